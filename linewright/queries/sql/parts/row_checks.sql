-- The names of the nine row checks.
['negative_sales', 'currency_formatted_sales', 'null_customer_name', 'null_postal_code',
 'mixed_date_formats', 'whitespace_case_labels', 'malformed_order_id', 'malformed_customer_id',
 'malformed_product_id']
