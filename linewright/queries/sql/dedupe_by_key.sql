FROM raw_order_lines
QUALIFY row_id IS NULL OR row_number() OVER (PARTITION BY row_id ORDER BY {{line_columns}}) = 1
