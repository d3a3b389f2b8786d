-- Every cell of the raw table, as text.
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_lines)
UNPIVOT INCLUDE NULLS (value FOR column_name IN ({{line_columns}}))
