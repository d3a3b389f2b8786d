WITH cells AS (SELECT column_name, trim(value, ' ') AS value, 1 AS cell FROM ({{raw_cells}})),
counts AS (
    SELECT
        rule_id,
        column_name,
        rule_kind,
        max_per_thousand,
        count(cell) AS checked,
        count(cell) FILTER (
            CASE
                WHEN rule_kind = 'required' THEN {{missing: value}}
                WHEN value IS NULL THEN false
                WHEN rule_kind = 'allowed' THEN list_contains(allowed_values, value) IS NOT TRUE
                WHEN rule_kind = 'shape' THEN list_contains(
                    allowed_values,
                    regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g')
                ) IS NOT TRUE
                WHEN rule_kind = 'length' THEN length(value) < min_value OR length(value) > max_value
                WHEN NOT {{is_decimal: value}} THEN true
                ELSE coalesce(TRY_CAST(value AS DECIMAL(38, 19)) < min_value, TRY_CAST(value AS DOUBLE) < min_value)
                  OR coalesce(TRY_CAST(value AS DECIMAL(38, 19)) > max_value, TRY_CAST(value AS DOUBLE) > max_value)
            END
        ) AS failed,
        rule_kind IN ('required', 'allowed', 'shape', 'range', 'length')
            AND list_contains(regexp_extract_all('{{line_columns}}', '\w+')[2:], column_name) AS is_valid
    FROM quality_rules
    LEFT JOIN cells USING (column_name)
    GROUP BY ALL
)
SELECT
    rule_id,
    column_name,
    rule_kind,
    if(is_valid, checked, NULL) AS rows_checked,
    if(is_valid, failed, NULL) AS violations,
    CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN failed * 1000 > max_per_thousand * checked THEN 'fail'
        ELSE 'pass'
    END AS status
FROM counts
