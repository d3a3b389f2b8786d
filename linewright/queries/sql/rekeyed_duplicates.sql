SELECT
    row_id,
    min(row_id) OVER entry AS original_row_id,
    order_id,
    product_id,
    sales,
    count(*) OVER entry AS group_lines
FROM typed_order_lines
WINDOW entry AS (PARTITION BY order_id, product_id, quantity, discount, sales)
QUALIFY row_id > original_row_id
