SELECT
    ship_mode,
    region,
    count(*) AS line_items,
    {{short_quotient: sum(days); count(*)}} AS avg_days,
    list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS p50_days,
    list(days ORDER BY days)[(90 * count(*) + 99) // 100] AS p90_days,
    list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS p99_days,
    max(days) AS max_days
FROM (SELECT *, CAST(ship_date - order_date AS INTEGER) AS days FROM typed_order_lines)
GROUP BY ship_mode, region
