WITH findings AS (
    SELECT
        file_id,
        count(*) AS records,
        min(record_no) FILTER (fault IS NOT NULL) AS first_bad,
        arg_min(fault, record_no) AS fault
    FROM ({{csv_records}})
    GROUP BY ALL
)
SELECT
    file_id,
    file_name,
    CASE
        WHEN len(regexp_extract_all(content, '"')) % 2 = 1 THEN 'open_quote'
        WHEN records IS NULL THEN 'empty'
        ELSE coalesce(fault, 'loaded')
    END AS status,
    if(status = 'open_quote', NULL, coalesce(records, 0)) AS data_records,
    if(status = 'open_quote', NULL, first_bad) AS first_bad_record,
    if(content <> '', nullif(min(file_id) OVER (PARTITION BY content), file_id), NULL) AS duplicate_of
FROM order_csv_files
LEFT JOIN findings USING (file_id)
