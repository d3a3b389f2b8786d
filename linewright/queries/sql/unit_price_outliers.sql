WITH priced AS (
    SELECT row_id, product_id, {{quotient: sales; quantity::DECIMAL(20) * (1 - discount)}} AS list_price
    FROM typed_order_lines
    WHERE product_id IS NOT NULL AND quantity > 0 AND discount < 1
),
medians AS (
    SELECT
        product_id,
        list(list_price ORDER BY list_price)[(count(*) + 1) // 2] AS median_price,
        count(*) AS product_lines
    FROM priced
    GROUP BY product_id
)
SELECT *, if(list_price > median_price, 'high', 'low') AS direction
FROM priced
JOIN medians USING (product_id)
WHERE product_lines >= 5 AND (list_price > 5 * median_price OR 5 * list_price < median_price)
