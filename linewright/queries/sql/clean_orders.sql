SELECT {{line_columns}} FROM ({{chosen: raw_order_lines; row_id}})
