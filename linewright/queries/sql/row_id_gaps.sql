WITH gaps AS (
    SELECT before + 1 AS gap_start, row_id - 1 AS gap_end
    FROM (SELECT row_id, lag(row_id) OVER (ORDER BY row_id) AS before FROM ({{clean_orders}}))
    WHERE row_id - before > 1
)
SELECT
    gap_start,
    gap_end,
    count(DISTINCT row_id) AS rejected_ids,
    gap_end - gap_start + 1 - rejected_ids AS unseen_ids
FROM gaps
LEFT JOIN raw_order_lines ON row_id BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end
