WITH members AS (SELECT customer_id AS id, sum(sales) AS sales FROM typed_order_lines GROUP BY ALL),
links AS MATERIALIZED (SELECT customer_id_a AS a, customer_id_b AS b FROM ({{similar_customer_names}}))
SELECT
    id AS customer_id,
    cluster_id,
    count(*) OVER same AS cluster_size,
    {{money: sum(sales) OVER same}} AS cluster_sales
FROM members
JOIN ({{clusters}}) USING (id)
WINDOW same AS (PARTITION BY cluster_id)
