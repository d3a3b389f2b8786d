-- The audit and the verdict for the raw table @1.
WITH clean AS MATERIALIZED ({{chosen: @1; row_id}}),
audit AS (
    FROM (
        UNPIVOT (SELECT {{violation_counts}} FROM clean)
        ON COLUMNS(*) INTO NAME constraint_name VALUE violations
    )
    UNION ALL
    SELECT 'unconvertible_value', count(*) FROM ({{converted: @1}}) WHERE {{unconvertible}}
)
SELECT
    '@1' AS source,
    *,
    max(violations) OVER () = 0 AS published,
    if(max(violations) OVER () = 0, (SELECT count(*) FROM clean), NULL) AS published_rows
FROM audit
