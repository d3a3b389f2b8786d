SELECT
    CAST(make_timestamp(epoch_us(changed_at)) AS DATE) AS day,
    defect_type,
    count(*) AS row_count,
    count(*) FILTER (list_contains(met, defect_type)) AS issue_count,
    issue_count >= 5 AND issue_count * 10 > row_count AS alert
FROM (SELECT changed_at, {{checks_met}} AS met, unnest({{row_checks}}) AS defect_type FROM order_line_feed)
GROUP BY day, defect_type
