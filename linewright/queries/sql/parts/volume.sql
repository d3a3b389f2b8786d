-- The measures of most reports.
count(DISTINCT order_id) AS orders,
count(*) AS line_items,
{{money: sum(sales)}} AS total_sales,
{{money: sum(profit)}} AS total_profit
