-- The loaded lines take the raw table's name here, so the definitions over that table apply.
WITH raw_order_lines AS MATERIALIZED (SELECT * EXCLUDE file_id FROM ({{load_raw_orders}}))
SELECT
    if(published, 'complete', 'stopped') AS status,
    raw_rows,
    if(published, clean_rows, NULL) AS clean_rows,
    if(published, clean_order_count, NULL) AS clean_order_count,
    dq_found,
    dirty_sales,
    if(published, clean_sales, NULL) AS clean_sales
FROM (
    SELECT *, (SELECT bool_and(published) FROM ({{gate: raw_order_lines}})) AS published
    FROM ({{run_summary}})
)
