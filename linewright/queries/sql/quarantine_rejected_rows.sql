SELECT
    row_id,
    coalesce(fault, 'duplicate') AS reason,
    count(*) - if(fault IS NULL, 1, 0) AS rejected_rows
FROM ({{converted: raw_order_lines}})
GROUP BY row_id, fault
HAVING rejected_rows > 0
