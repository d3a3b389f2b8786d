WITH winners AS MATERIALIZED (
    SELECT DISTINCT ON (row_id) {{line_columns}}
    FROM ({{usable_feed}})
    ORDER BY changed_at DESC, feed_id DESC
),
changed AS (FROM winners EXCEPT FROM typed_order_lines)
SELECT *, if(row_id IN (SELECT row_id FROM typed_order_lines), 'updated', 'inserted') AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM typed_order_lines ANTI JOIN changed USING (row_id)
