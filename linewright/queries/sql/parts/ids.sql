-- The three identifiers, standardised.
{{id: order_id}} AS order_id, {{id: customer_id}} AS customer_id, {{id: product_id}} AS product_id
