WITH pairs AS (
    SELECT
        unnest(['order_id', 'order_id', 'customer_id', 'customer_id',
                'product_id', 'product_id', 'postal_code', 'state_province']) AS key_column,
        unnest(['customer_id', 'order_date', 'customer_name', 'segment',
                'product_name', 'category', 'state_province', 'region']) AS dependent_column,
        unnest([order_id, order_id, customer_id, customer_id,
                product_id, product_id, postal_code, state_province]) AS key_value,
        unnest([customer_id, order_date::VARCHAR, customer_name, segment,
                product_name, category, state_province, region]) AS value
    FROM typed_order_lines
)
SELECT
    key_column,
    dependent_column,
    key_value,
    count(*) AS distinct_values,
    CAST(sum(lines) AS BIGINT) AS line_items,
    first(value ORDER BY lines DESC, value) AS usual_value,
    CAST(sum(lines) - max(lines) AS BIGINT) AS deviating_lines
FROM (
    SELECT *, count(*) AS lines FROM pairs
    WHERE NOT {{missing: key_value}} AND NOT {{missing: value}}
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) > 1
