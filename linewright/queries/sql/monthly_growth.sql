WITH sold AS (
    SELECT [region, category] AS series, date_trunc('month', order_date) AS start, sum(sales) AS sales
    FROM typed_order_lines
    GROUP BY ALL
),
grid AS (
    SELECT series, unnest((SELECT generate_series(min(start), max(start), INTERVAL 1 MONTH) FROM sold)) AS start
    FROM (SELECT DISTINCT series FROM sold)
),
figures AS (
    SELECT
        *,
        sum(amount) OVER (PARTITION BY series, year(start) ORDER BY start) AS so_far,
        lag(amount) OVER (PARTITION BY series ORDER BY start) AS month_before,
        lag(amount, 12) OVER (PARTITION BY series ORDER BY start) AS year_before
    FROM (SELECT *, coalesce(sales, 0) AS amount FROM grid LEFT JOIN sold USING (series, start))
)
SELECT
    series[1] AS region,
    series[2] AS category,
    strftime(start, '%Y-%m') AS month,
    {{money: amount}} AS total_sales,
    {{money: so_far}} AS ytd_sales,
    {{quotient: 100 * (amount - month_before); month_before}} AS mom_pct,
    {{quotient: 100 * (amount - year_before); year_before}} AS yoy_pct
FROM figures
