SELECT * FROM ({{gate: raw_order_lines}})
UNION ALL
SELECT * FROM ({{gate: order_line_feed}})
