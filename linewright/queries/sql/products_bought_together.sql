WITH items AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM typed_order_lines WHERE product_id IS NOT NULL)
)
SELECT
    a.product_id AS product_id_a,
    b.product_id AS product_id_b,
    count(*) AS orders_both,
    a.orders AS orders_a,
    b.orders AS orders_b,
    orders_both * (SELECT count(DISTINCT order_id) FROM items) / (orders_a * orders_b) AS lift
FROM items AS a
JOIN items AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_id_a, product_id_b, orders_a, orders_b
HAVING count(*) >= 3
