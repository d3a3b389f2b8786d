SELECT strftime(order_date, '%Y-%m') AS month, {{volume}} FROM ({{clean_orders}}) GROUP BY ALL
