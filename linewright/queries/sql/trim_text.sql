SELECT * REPLACE ({{texts}}) FROM raw_order_lines
