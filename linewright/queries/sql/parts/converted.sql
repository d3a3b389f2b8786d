-- Every row of the table @1, converted, with its original as the struct `raw` and its first fault.
SELECT
    * REPLACE (abs(sales) AS sales, abs(quantity) AS quantity, abs(discount) AS discount),
    sales AS signed_sales,
    CASE
        WHEN row_id IS NULL OR row_id < 0 THEN 'bad_row_id'
        WHEN sales IS NULL THEN 'bad_sales'
        WHEN quantity IS NULL THEN 'bad_quantity'
        WHEN discount IS NULL THEN 'bad_discount'
        WHEN profit IS NULL THEN 'bad_profit'
        WHEN order_date IS NULL THEN 'bad_order_date'
        WHEN ship_date IS NULL THEN 'bad_ship_date'
        WHEN ship_date < order_date THEN 'ship_before_order'
    END AS fault
FROM (
    SELECT
        * REPLACE (
            {{ids}}, {{labels}}, {{texts}}, {{dates}}, {{signed_numbers}},
            {{postal: postal_code}} AS postal_code
        ),
        source AS raw
    FROM @1 AS source
)
