SELECT product_name, sub_category, {{volume}}
FROM ({{clean_orders}})
GROUP BY ALL
ORDER BY total_sales DESC, product_name, sub_category
LIMIT 10
