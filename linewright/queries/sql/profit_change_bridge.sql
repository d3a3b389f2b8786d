WITH items AS MATERIALIZED (
    SELECT
        year(order_date) AS order_year, [category, sub_category, product_id] AS item,
        sum(quantity) AS q, sum(sales) AS s, sum(profit) AS p
    FROM typed_order_lines
    GROUP BY ALL
),
earlier AS (SELECT order_year + 1 AS order_year, item, q AS q0, s AS s0, p AS p0 FROM items),
effects AS (
    SELECT
        *,
        {{scaled_quotient: (q - q0) * p0; q0; 10000}} * 0.0001 AS volume,
        {{scaled_quotient: s * q0 - q * s0; q0; 10000}} * 0.0001 AS price
    FROM items FULL JOIN earlier USING (order_year, item)
)
SELECT
    CAST(order_year AS INTEGER) AS order_year, item[1] AS category, item[2] AS sub_category,
    {{total: p0}} AS previous_profit,
    CAST(coalesce(sum(volume), 0) AS DECIMAL(38, 4)) AS volume_effect,
    CAST(coalesce(sum(price), 0) AS DECIMAL(38, 4)) AS price_effect,
    CAST(coalesce(sum(p - p0 - volume - price), 0) AS DECIMAL(38, 4)) AS cost_effect,
    {{total: if(q0 IS NULL, p, 0)}} AS new_effect,
    {{total: if(q IS NULL, -p0, 0)}} AS discontinued_effect,
    {{total: p}} AS total_profit
FROM effects
WHERE order_year > (SELECT min(order_year) FROM items)
  AND order_year <= (SELECT max(order_year) FROM items)
GROUP BY ALL
