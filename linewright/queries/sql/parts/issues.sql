-- The ten issue counts of the raw table @1.
SELECT defect_type, count(met) AS issue_count
FROM (SELECT unnest({{row_checks}}) AS defect_type)
LEFT JOIN (SELECT unnest({{checks_met}}) AS met FROM @1) ON met = defect_type
GROUP BY defect_type
UNION ALL
SELECT 'duplicate_rows', count(*) - count(DISTINCT row_id) FROM @1
