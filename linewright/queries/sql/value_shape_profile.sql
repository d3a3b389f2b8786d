WITH shapes AS (
    SELECT
        column_name,
        regexp_replace(
            regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g'
        ) AS shape,
        count(*) AS row_count,
        min(value) AS example
    FROM raw_order_lines
    UNPIVOT (value FOR column_name IN (
        order_id, customer_id, product_id, order_date, ship_date, postal_code,
        sales, quantity, discount, profit
    ))
    GROUP BY ALL
)
SELECT column_name, shape, row_count, {{quotient: 100 * row_count; filled}} AS share_pct, example
FROM (SELECT *, sum(row_count) OVER (PARTITION BY column_name) AS filled FROM shapes)
