{{fills: customer_name; customer_id; customer_id}}
UNION ALL {{fills: state_province; postal_code; postal_code}}
UNION ALL {{fills: postal_code; customer_id; city}}
