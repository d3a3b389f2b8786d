SELECT * REPLACE ({{signed_numbers}}) FROM raw_order_lines
