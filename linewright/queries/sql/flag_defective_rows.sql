SELECT
    row_id,
    order_id,
    customer_id,
    list_sort({{checks_met}} || if(row_id IS NULL OR copies > 1, ['duplicate_rows'], [])) AS defect_types
FROM (SELECT *, count(*) OVER (PARTITION BY row_id) AS copies FROM raw_order_lines)
WHERE len(defect_types) > 0
