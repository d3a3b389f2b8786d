WITH cells AS (
    SELECT
        strftime(order_date, '%Y-%m') AS month,
        region,
        count(*) AS dirty_lines,
        count(*) FILTER (is_chosen) AS clean_lines,
        {{total: {{dirty_amount: raw.sales}} }} AS dirty_sales,
        {{total: if(is_chosen, sales, 0)}} AS clean_sales
    FROM (
        SELECT
            *,
            fault IS NULL AND row_number() OVER (PARTITION BY row_id, fault ORDER BY {{line_columns}}) = 1
                AS is_chosen
        FROM ({{converted: raw_order_lines}})
    )
    GROUP BY ALL
)
SELECT
    *,
    CAST(dirty_sales - clean_sales AS DECIMAL(24, 4)) AS sales_impact,
    {{quotient: 100 * sales_impact; clean_sales}} AS sales_impact_pct
FROM cells
