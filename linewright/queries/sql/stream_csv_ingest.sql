SELECT
    min(file_id) AS first_file_id,
    count(*) AS deliveries,
    min(received_at) AS first_received_at,
    bool_and(status IN ('loaded', 'empty')) AS accepted,
    max(if(status = 'loaded', data_records, 0)) AS rows_loaded
FROM order_csv_files
JOIN ({{csv_load_audit}}) USING (file_id)
GROUP BY coalesce(content, '')
