SELECT * FROM raw_order_lines AS line WHERE {{parseable: line}}
