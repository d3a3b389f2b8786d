SELECT
    category,
    sub_category,
    {{volume}},
    {{margin}},
    {{short_quotient: 100 * sum(discount); count(*)}} AS avg_discount_pct
FROM ({{clean_orders}})
GROUP BY ALL
