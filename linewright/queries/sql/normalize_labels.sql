SELECT * REPLACE ({{labels}}) FROM raw_order_lines
