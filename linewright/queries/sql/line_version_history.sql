WITH versions AS (
    SELECT *, NULL AS changed_at, NULL AS feed_id FROM typed_order_lines
    UNION ALL
    SELECT {{line_columns}}, changed_at, feed_id FROM ({{usable_feed}})
),
changes AS (
    FROM (SELECT *, struct_pack({{line_columns}}) AS content FROM versions)
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY row_id ORDER BY changed_at NULLS FIRST, feed_id)
)
SELECT
    row_id,
    CAST(row_number() OVER line AS INTEGER) AS version_no,
    changed_at AS valid_from,
    lead(changed_at) OVER line AS valid_to,
    lead(feed_id) OVER line IS NULL AS is_current,
    order_id, order_date, ship_date, region, sales, quantity, discount, profit
FROM changes
WINDOW line AS (PARTITION BY row_id ORDER BY changed_at NULLS FIRST, feed_id)
