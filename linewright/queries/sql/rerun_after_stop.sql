WITH undisturbed (table_name, row_count, is_gated) AS (
    SELECT 'raw_orders', count(*), false FROM raw_order_lines
    UNION ALL SELECT 'dq_summary', count(*), false FROM ({{dq_summary}})
    UNION ALL SELECT 'clean_orders', count(*), true FROM ({{clean_orders}})
    UNION ALL SELECT report_name, row_count, true FROM ({{build_business_reports}})
),
gate AS (SELECT bool_and(published) FROM ({{gate: raw_order_lines}}))
SELECT attempt, table_name, if(NOT is_gated OR attempt = 2 AND (FROM gate), row_count, NULL) AS row_count
FROM (SELECT unnest([1, 2]) AS attempt, * FROM undisturbed)
