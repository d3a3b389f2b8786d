WITH survivors AS MATERIALIZED (
    SELECT *, row_number() OVER () AS copy FROM ({{converted: raw_order_lines}}) WHERE fault IS NULL
),
before AS (
    UNPIVOT (SELECT copy, raw.* FROM survivors)
    ON COLUMNS(* EXCLUDE (copy, row_id)) INTO NAME column_name VALUE raw_value
),
after AS (
    UNPIVOT (SELECT copy, COLUMNS(* EXCLUDE (copy, raw))::VARCHAR FROM survivors)
    ON COLUMNS(* EXCLUDE copy) INTO NAME column_name VALUE clean_value
)
SELECT row_id, column_name, raw_value, clean_value, count(*) AS occurrences
FROM before
JOIN after USING (copy, column_name)
WHERE if(
    column_name IN ('sales', 'quantity', 'discount', 'profit'),
    regexp_matches(raw_value, '[$, ]')
        OR TRY_CAST(raw_value AS DECIMAL(38, 27)) <> TRY_CAST(clean_value AS DECIMAL(38, 27)),
    raw_value <> clean_value
)
GROUP BY ALL
