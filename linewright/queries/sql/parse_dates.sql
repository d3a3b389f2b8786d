SELECT * REPLACE ({{dates}}) FROM raw_order_lines
