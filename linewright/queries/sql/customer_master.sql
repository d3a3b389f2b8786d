SELECT
    customer_id,
    {{latest_known: customer_name}},
    {{latest_known: segment}},
    {{latest_known: postal_code}},
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    {{volume}}
FROM typed_order_lines
GROUP BY customer_id
