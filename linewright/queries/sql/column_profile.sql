WITH cells AS MATERIALIZED (SELECT *, 1 AS cell FROM ({{raw_cells}})),
top AS (
    SELECT DISTINCT ON (column_name) column_name, value AS top_value, count(*) AS top_count
    FROM cells WHERE value IS NOT NULL
    GROUP BY column_name, value
    ORDER BY top_count DESC, value
)
SELECT * FROM (
    SELECT
        column_name,
        count(cell) AS row_count,
        count(cell) - count(value) AS null_count,
        count(value) FILTER ({{missing: value}}) AS marker_count,
        count(*) FILTER (value <> trim(value, ' ')) AS padded_count,
        count(DISTINCT value) AS distinct_count,
        CAST(min(length(value)) AS INTEGER) AS min_length,
        CAST(max(length(value)) AS INTEGER) AS max_length
    FROM (SELECT unnest(regexp_extract_all('{{line_columns}}', '\w+')) AS column_name)
    LEFT JOIN cells USING (column_name)
    GROUP BY ALL
)
LEFT JOIN top USING (column_name)
