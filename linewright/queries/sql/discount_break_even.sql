WITH marked AS (
    SELECT *, min(discount) FILTER (step_profit < 0) OVER (PARTITION BY region, sub_category) AS threshold
    FROM (
        SELECT *, sum(profit) OVER (PARTITION BY region, sub_category, discount) AS step_profit
        FROM typed_order_lines
    )
)
SELECT
    region,
    sub_category,
    count(*) AS line_items,
    count(*) FILTER (profit < 0) AS loss_lines,
    min(threshold) AS first_losing_discount,
    count(*) FILTER (discount >= threshold) AS lines_beyond,
    {{money: sum(if(discount >= threshold, sales, 0))}} AS sales_beyond,
    {{money: sum(if(discount >= threshold, profit, 0))}} AS profit_beyond
FROM marked
GROUP BY ALL
