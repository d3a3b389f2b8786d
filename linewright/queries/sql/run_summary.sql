SELECT
    (SELECT count(*) FROM raw_order_lines) AS raw_rows,
    count(*) AS clean_rows,
    count(DISTINCT order_id) AS clean_order_count,
    (SELECT CAST(sum(issue_count) AS BIGINT) FROM ({{dq_summary}})) AS dq_found,
    (
        SELECT {{money: sum(TRY_CAST(number AS DECIMAL(38, 17)))}}
        FROM (SELECT {{bare: sales}} AS number FROM raw_order_lines)
        WHERE regexp_full_match(number, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
    ) AS dirty_sales,
    {{money: sum(sales)}} AS clean_sales
FROM ({{clean_orders}})
