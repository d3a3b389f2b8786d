WITH counts AS (
    SELECT column_name, value, count(*) FILTER (side = 'old') AS old, count(*) FILTER (side = 'new') AS new
    FROM (
        SELECT COLUMNS(*)::VARCHAR, 'old' AS side FROM typed_order_lines
        UNION ALL SELECT COLUMNS(*)::VARCHAR, 'new' FROM ({{clean_orders}})
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE side)))
    GROUP BY ALL
),
shares AS (
    SELECT *, (old + 1) / sum(old + 1) OVER whole AS old_share, (new + 1) / sum(new + 1) OVER whole AS new_share
    FROM counts
    WINDOW whole AS (PARTITION BY column_name)
)
SELECT
    column_name,
    coalesce(sum((new_share - old_share) * ln(new_share / old_share)), 0) AS psi,
    count(*) FILTER (old = 0) AS new_values,
    count(*) FILTER (new = 0) AS vanished_values,
    psi > 0.1 AS drifted
FROM (
    SELECT unnest(['ship_mode', 'segment', 'region', 'state_province',
                   'category', 'sub_category', 'product_id', 'discount']) AS column_name
)
LEFT JOIN shares USING (column_name)
GROUP BY column_name
