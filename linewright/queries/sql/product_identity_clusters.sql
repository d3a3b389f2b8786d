WITH members AS MATERIALIZED (
    SELECT product_id AS id, nullif(lower(trim(product_name, ' ')), '') AS name, sum(sales) AS sales
    FROM typed_order_lines
    WHERE product_id IS NOT NULL
    GROUP BY ALL
),
links AS (SELECT one.id AS a, other.id AS b FROM members AS one JOIN members AS other USING (name)),
placed AS MATERIALIZED ({{clusters}})
SELECT id AS product_id, figures.*
FROM placed
JOIN (
    SELECT
        cluster_id,
        count(DISTINCT id) AS cluster_size,
        count(DISTINCT name) AS cluster_names,
        {{money: sum(sales)}} AS cluster_sales
    FROM members
    JOIN placed USING (id)
    GROUP BY ALL
) AS figures USING (cluster_id)
