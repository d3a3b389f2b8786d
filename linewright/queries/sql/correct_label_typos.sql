WITH spellings AS MATERIALIZED (
    SELECT column_name, value, lower(value) AS folded, count(*) AS lines
    FROM ({{clean_orders}})
    UNPIVOT (value FOR column_name IN (
        ship_mode, segment, region, category, sub_category, city, state_province
    ))
    WHERE NOT {{missing: value}}
    GROUP BY ALL
)
SELECT DISTINCT ON (column_name, value) * EXCLUDE (a, b)
FROM (
    SELECT
        column_name,
        rare.value,
        common.value AS suggested_value,
        CAST(rare.folded <> common.folded AS INTEGER) AS distance,
        rare.lines AS line_items,
        common.lines AS suggested_lines,
        rare.folded AS a,
        common.folded AS b
    FROM spellings AS rare
    JOIN spellings AS common USING (column_name)
    WHERE common.lines >= 20 * rare.lines
)
WHERE list_bool_or([
    left(a, i) = left(b, i) AND (
        a[i + 2:] IN (b[i + 1:], b[i + 2:])
        OR a[i + 1:] = b[i + 2:]
        OR a[i + 2] || a[i + 1] || a[i + 3:] = b[i + 1:]
    )
    FOR i IN range(length(a) + 1)
])
ORDER BY distance, suggested_lines DESC, suggested_value
