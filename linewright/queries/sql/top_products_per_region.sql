SELECT
    region,
    month,
    CAST(row_number() OVER (
        PARTITION BY region, month ORDER BY total_sales DESC, product_name, sub_category
    ) AS INTEGER) AS sales_rank,
    * EXCLUDE (region, month)
FROM (
    SELECT region, strftime(order_date, '%Y-%m') AS month, product_name, sub_category, {{volume}}
    FROM typed_order_lines
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
