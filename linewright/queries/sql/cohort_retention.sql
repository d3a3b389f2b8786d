WITH lines AS (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS joined FROM typed_order_lines),
sizes AS (
    SELECT strftime(joined, '%Y-%m') AS cohort_month, count(DISTINCT customer_id) AS cohort_size
    FROM lines
    GROUP BY ALL
)
SELECT
    cohort_month,
    CAST(date_diff('month', joined, order_date) AS INTEGER) AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    {{quotient: 100 * active_customers; cohort_size}} AS retention_pct,
    {{money: sum(sales)}} AS total_sales
FROM lines
JOIN sizes ON cohort_month = strftime(joined, '%Y-%m')
GROUP BY cohort_month, months_since, cohort_size
