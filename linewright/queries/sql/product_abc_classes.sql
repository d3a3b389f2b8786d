SELECT
    * EXCLUDE (so_far, overall),
    {{quotient: 100 * so_far; overall}} AS cumulative_pct,
    CASE
        WHEN 100 * (so_far - total_sales) < 80 * overall THEN 'A'
        WHEN 100 * (so_far - total_sales) < 95 * overall THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT
        *,
        row_number() OVER ranked AS sales_rank,
        sum(total_sales) OVER ranked AS so_far,
        sum(total_sales) OVER () AS overall
    FROM (SELECT product_name, sub_category, {{total: sales}} AS total_sales FROM typed_order_lines GROUP BY ALL)
    WINDOW ranked AS (ORDER BY total_sales DESC, product_name, sub_category)
)
