WITH received AS (
    SELECT
        batch_id,
        count(*) AS received_rows,
        CAST(sum(len({{checks_met}})) + count(*) - count(DISTINCT row_id) AS BIGINT) AS dq_found
    FROM order_line_feed
    GROUP BY batch_id
),
clean AS MATERIALIZED ({{chosen: order_line_feed; batch_id, row_id}}),
findings AS (
    SELECT batch_id, found
    FROM (SELECT batch_id, {{violation_counts}} FROM clean GROUP BY batch_id)
    UNPIVOT (found FOR constraint_name IN (COLUMNS(* EXCLUDE batch_id)))
    UNION ALL
    SELECT batch_id, 1 FROM ({{converted: order_line_feed}}) WHERE {{unconvertible}}
)
SELECT
    received.*,
    coalesce(lines, 0) AS clean_rows,
    CAST(coalesce(found, 0) AS BIGINT) AS violations,
    violations = 0 AS accepted,
    CAST(if(accepted, coalesce(sales, 0), 0) AS DECIMAL(24, 4)) AS published_sales
FROM received
LEFT JOIN (SELECT batch_id, count(*) AS lines, sum(sales) AS sales FROM clean GROUP BY ALL) USING (batch_id)
LEFT JOIN (SELECT batch_id, sum(found) AS found FROM findings GROUP BY ALL) USING (batch_id)
