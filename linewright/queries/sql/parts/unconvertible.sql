-- Whether a converted row looked parseable but holds an oversized number or an impossible date.
({{parseable: raw}} AND (
    sales IS NULL OR quantity IS NULL OR discount IS NULL OR profit IS NULL
    OR order_date IS NULL
       AND regexp_full_match(raw.order_date, ' *(\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}) *')
    OR ship_date IS NULL
       AND regexp_full_match(raw.ship_date, ' *(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}) *')
))
