SELECT
    order_id,
    first(line.customer_id ORDER BY row_id) AS customer_id,
    min(line.order_date) AS order_date,
    max(ship_date) AS last_ship_date,
    CAST(max(ship_date) - min(line.order_date) AS INTEGER) AS fulfillment_days,
    count(*) AS line_items,
    count(DISTINCT product_id) AS products,
    CAST(sum(quantity) AS BIGINT) AS units,
    {{total: sales}} AS total_sales,
    {{total: profit}} AS total_profit,
    count(DISTINCT (line.customer_id, line.order_date)) = 1 AS consistent
FROM typed_order_lines AS line
GROUP BY order_id
