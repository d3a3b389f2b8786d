SELECT * REPLACE ({{postal: postal_code}} AS postal_code) FROM raw_order_lines
