-- The names of the row checks that a raw row meets.
list_sort(list_distinct([
    if({{is_negative: sales}}, 'negative_sales', NULL),
    if(regexp_matches(trim(sales, ' '), '(?s)^\$.'), 'currency_formatted_sales', NULL),
    if({{missing: customer_name}}, 'null_customer_name', NULL),
    if({{missing: postal_code}}, 'null_postal_code', NULL),
    if(regexp_full_match(order_date, ' *\d{2}/\d{2}/\d{4} *')
       OR regexp_full_match(ship_date, ' *\d{4}/\d{2}/\d{2} *'), 'mixed_date_formats', NULL),
    if(list_bool_or([x <> trim(x, ' ') OR x = lower(x) FOR x IN [ship_mode, category, region]]),
       'whitespace_case_labels', NULL),
    if(NOT regexp_full_match({{id: order_id}}, '[A-Z]{2}-[0-9]{4}-[0-9]+'),
       'malformed_order_id', NULL),
    if(NOT regexp_full_match({{id: customer_id}}, '[A-Z]{2}-[0-9]+'),
       'malformed_customer_id', NULL),
    if(NOT regexp_full_match({{id: product_id}}, '(?s).{2,}-.{2}-[0-9]+'),
       'malformed_product_id', NULL)
]))
