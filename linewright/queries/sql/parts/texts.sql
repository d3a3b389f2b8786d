-- The free-text columns, trimmed.
trim(customer_name, ' ') AS customer_name, trim(country_region, ' ') AS country_region,
trim(city, ' ') AS city, trim(state_province, ' ') AS state_province,
trim(sub_category, ' ') AS sub_category, trim(product_name, ' ') AS product_name
