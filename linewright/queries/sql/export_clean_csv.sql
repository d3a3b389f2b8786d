SELECT row_id, row_number() OVER (ORDER BY row_id) AS position, {{csv_record: fields}} AS record
FROM (SELECT row_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS fields FROM ({{clean_orders}}))
