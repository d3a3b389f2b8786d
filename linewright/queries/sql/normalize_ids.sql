SELECT * REPLACE ({{ids}}) FROM raw_order_lines
