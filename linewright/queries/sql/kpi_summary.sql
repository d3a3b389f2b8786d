SELECT
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers,
    {{money: sum(sales)}} AS total_sales,
    {{money: sum(profit)}} AS total_profit,
    {{margin}},
    {{quotient: sum(sales); total_orders}} AS average_order_value,
    CAST(sum(quantity) AS BIGINT) AS total_units_sold,
    {{short_quotient: sum(ship_date - order_date); count(*)}} AS avg_fulfillment_days
FROM ({{clean_orders}})
