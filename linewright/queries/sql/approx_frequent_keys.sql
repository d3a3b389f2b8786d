SELECT column_name, {{id: value}} AS value, count(*) AS estimated_rows
FROM raw_order_lines
UNPIVOT (value FOR column_name IN (order_id, customer_id, product_id, postal_code))
GROUP BY ALL
HAVING count(*) * 200 > (SELECT count(*) FROM raw_order_lines)
