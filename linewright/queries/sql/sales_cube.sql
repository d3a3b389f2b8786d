SELECT
    CAST(grouping(order_year, region, segment, category) AS INTEGER) AS rolled_up,
    order_year, region, segment, category,
    {{volume}},
    {{margin}}
FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS order_year FROM typed_order_lines)
GROUP BY CUBE (order_year, region, segment, category)
HAVING count(*) > 0
