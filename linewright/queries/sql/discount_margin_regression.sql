SELECT
    sub_category,
    count(*) AS line_items,
    CASE WHEN min(x) < max(x) THEN if(min(y) < max(y), covar_pop(x, y) / var_pop(x), 0) END AS slope,
    avg(y) - slope * avg(x) AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (
    SELECT
        sub_category,
        CAST(discount AS DOUBLE) AS x,
        CAST(profit * 10000 AS BIGINT) / CAST(sales * 10000 AS BIGINT) AS y
    FROM typed_order_lines
    WHERE sales > 0
)
GROUP BY sub_category
