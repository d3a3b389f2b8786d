SELECT
    day,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers,
    {{money: sum(sales)}} AS total_sales,
    {{money: sum(profit)}} AS total_profit,
    {{quotient: sum(sales); total_orders}} AS average_order_value
FROM (SELECT DISTINCT order_date AS day FROM typed_order_lines)
JOIN typed_order_lines ON order_date BETWEEN day - 29 AND day
GROUP BY day
