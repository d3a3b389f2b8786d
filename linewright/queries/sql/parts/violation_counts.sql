-- Aggregates over typed lines: one count per constraint.
count(*) - count(DISTINCT row_id) AS primary_key,
count(*) - count(order_id) AS not_null_order_id,
count(*) - count(order_date) AS not_null_order_date,
count(*) - count(ship_date) AS not_null_ship_date,
count(*) - count(customer_id) AS not_null_customer_id,
count(*) - count(sales) AS not_null_sales,
count(*) - count(quantity) AS not_null_quantity,
count(*) - count(discount) AS not_null_discount,
count(*) - count(profit) AS not_null_profit,
count(*) FILTER (sales < 0) AS chk_sales_non_negative,
count(*) FILTER (quantity <= 0) AS chk_quantity_positive,
count(*) FILTER (discount < 0 OR discount > 1) AS chk_discount_range,
count(*) FILTER (ship_date < order_date) AS chk_ship_after_order
