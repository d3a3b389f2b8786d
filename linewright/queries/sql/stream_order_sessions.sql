WITH marked AS (
    SELECT *, epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER in_order > 1800000000 AS is_after_gap
    FROM (SELECT {{id: order_id}} AS order_id, changed_at, row_id FROM order_line_feed)
    WHERE order_id <> ''
    WINDOW in_order AS (PARTITION BY order_id ORDER BY changed_at)
)
SELECT
    order_id,
    min(changed_at) AS session_start,
    max(changed_at) AS session_end,
    count(*) AS feed_rows,
    count(DISTINCT row_id) AS line_items,
    gaps = 0 AS is_first
FROM (
    SELECT *, count(*) FILTER (is_after_gap) OVER (PARTITION BY order_id ORDER BY changed_at) AS gaps
    FROM marked
)
GROUP BY order_id, gaps
