SELECT *, issue_count AS detected
FROM (
    SELECT
        count(*) FILTER ({{is_negative: quantity}}) AS negative_quantity,
        count(*) FILTER ({{is_negative: discount}}) AS negative_discount,
        count(*) FILTER ({{missing: state_province}}) AS null_state_province,
        count(*) FILTER (order_id <> {{id: order_id}}) AS whitespace_case_order_id,
        count(*) FILTER (customer_id <> {{id: customer_id}}) AS whitespace_case_customer_id,
        count(*) FILTER (product_id <> {{id: product_id}}) AS whitespace_case_product_id
    FROM raw_order_lines
) UNPIVOT (issue_count FOR defect_type IN (COLUMNS(*)))
