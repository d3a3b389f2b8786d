-- The fills for the column @1, from donors that share the columns @2 and @3.
SELECT
    row_id,
    '@1' AS column_name,
    filled_value,
    coalesce(donor_lines, 0) AS donor_lines,
    coalesce(agreeing_lines, 0) AS agreeing_lines
FROM typed_order_lines
LEFT JOIN (
    SELECT
        shared,
        first(value ORDER BY lines DESC, value) AS filled_value,
        CAST(sum(lines) AS BIGINT) AS donor_lines,
        max(lines) AS agreeing_lines
    FROM (
        SELECT [@2, @3] AS shared, @1 AS value, count(*) AS lines
        FROM typed_order_lines
        WHERE NOT ({{missing: @1}} OR {{missing: @2}} OR {{missing: @3}})
        GROUP BY ALL
    )
    GROUP BY shared
) ON shared = [@2, @3]
WHERE {{missing: @1}}
