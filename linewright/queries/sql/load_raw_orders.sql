SELECT * FROM (
    SELECT
        file_id, TRY_CAST(v[1] AS BIGINT), v[2], v[3], v[4], v[5], v[6], v[7], v[8], v[9], v[10],
        v[11], v[12], v[13], v[14], v[15], v[16], v[17], v[18], v[19], v[20], v[21]
    FROM ({{csv_records}})
    WHERE file_id IN (SELECT file_id FROM ({{csv_load_audit}}) WHERE status = 'loaded')
) AS loaded (file_id, {{line_columns}})
