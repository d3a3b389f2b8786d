-- The data records of the delivered files, with their field values and their fault.
WITH lines AS (
    SELECT file_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT file_id, regexp_extract_all(content, '[^\n]*\n|[^\n]+') AS pieces FROM order_csv_files)
),
marked AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY file_id ORDER BY line_no) - quotes) % 2 = 0 AS starts
    FROM (SELECT *, len(regexp_extract_all(line, '"')) AS quotes FROM lines)
),
records AS (
    SELECT file_id, record_no, regexp_replace(string_agg(line, '' ORDER BY line_no), '\r?\n$', '') AS record
    FROM (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no
        FROM marked
    )
    GROUP BY ALL
)
SELECT
    file_id,
    record_no,
    [
        if(f LIKE '"%",', replace(f[2:-3], '""', '"'), nullif(f[:-2], ''))
        FOR f IN regexp_extract_all(record || ',', '([^",]|"[^"]*")*,')
    ] AS v,
    CASE
        WHEN len(v) <> 21 THEN 'bad_field_count'
        WHEN NOT regexp_full_match(v[1], ' *[+-]?[0-9]+ *') THEN 'bad_row_id'
        WHEN v[1] IS NOT NULL AND TRY_CAST(v[1] AS BIGINT) IS NULL THEN 'bad_row_id'
    END AS fault
FROM records
WHERE record_no > 0
