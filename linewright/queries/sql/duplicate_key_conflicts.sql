WITH differing AS (
    SELECT
        row_id,
        list(column_name ORDER BY list_position(regexp_extract_all('{{line_columns}}', '\w+'), column_name)) AS names
    FROM (
        SELECT row_id, column_name
        FROM raw_order_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
        GROUP BY ALL
        HAVING count(DISTINCT [value]) > 1
    )
    GROUP BY row_id
)
SELECT
    row_id,
    count(*) AS copies,
    count(DISTINCT raw) AS raw_versions,
    coalesce(any_value(names), []) AS differing_columns,
    count(DISTINCT ({{line_columns}})) FILTER (fault IS NULL) AS clean_versions
FROM ({{converted: raw_order_lines}})
LEFT JOIN differing USING (row_id)
WHERE row_id IS NOT NULL
GROUP BY row_id
HAVING copies > 1
