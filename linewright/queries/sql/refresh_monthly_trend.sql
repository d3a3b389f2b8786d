WITH merged AS MATERIALIZED ({{merge_feed_upsert}}),
sides AS (
    SELECT *, 1 AS side FROM merged
    UNION ALL
    SELECT typed_order_lines.*, action, -1 FROM typed_order_lines JOIN merged USING (row_id)
)
SELECT
    strftime(order_date, '%Y-%m') AS month,
    count(DISTINCT order_id) FILTER (side = 1) AS orders,
    count(*) FILTER (side = 1) AS line_items,
    {{money: sum(if(side = 1, sales, 0))}} AS total_sales,
    {{money: sum(if(side = 1, profit, 0))}} AS total_profit,
    CAST(sum(side) AS BIGINT) AS line_items_change,
    {{money: sum(if(side = 1, sales, -sales))}} AS sales_change,
    bool_or(action <> 'unchanged') AS touched
FROM sides
GROUP BY ALL
