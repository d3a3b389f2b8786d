-- Every day's books are written out in full. Day 0 is the opening ledger.
WITH days AS MATERIALIZED (
    SELECT CAST(received_at AS DATE) AS close_date, count(*) AS received_rows,
           row_number() OVER (ORDER BY close_date) AS day_no
    FROM order_line_feed
    GROUP BY close_date
),
versions AS MATERIALIZED (
    SELECT day_no AS known_from, changed_at, feed_id, {{line_columns}}
    FROM ({{usable_feed}}) JOIN days ON close_date = CAST(received_at AS DATE)
    UNION ALL
    SELECT 0, NULL, NULL, * FROM typed_order_lines
),
books AS (
    SELECT DISTINCT ON (day_no, row_id) *, row({{line_columns}}) AS line
    FROM versions JOIN (SELECT day_no FROM days UNION SELECT 0) ON known_from <= day_no
    ORDER BY changed_at DESC, feed_id DESC
),
figures AS (
    SELECT
        day_no,
        count(*) FILTER (earlier IS NULL) AS inserted_lines,
        count(*) FILTER (earlier IS NOT NULL AND earlier IS DISTINCT FROM line) AS updated_lines,
        count(*) AS line_items,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT customer_id) AS unique_customers,
        {{money: sum(sales)}} AS total_sales,
        {{money: sum(profit)}} AS total_profit,
        {{margin}},
        {{quotient: sum(sales); total_orders}} AS average_order_value,
        CAST(sum(quantity) AS BIGINT) AS total_units_sold,
        {{short_quotient: sum(ship_date - order_date); count(*)}} AS avg_fulfillment_days
    FROM (SELECT *, lag(line) OVER (PARTITION BY row_id ORDER BY day_no) AS earlier FROM books)
    GROUP BY day_no
)
SELECT
    close_date,
    received_rows,
    received_rows - (SELECT count(*) FROM versions WHERE known_from = day_no) AS unusable_rows,
    figures.* EXCLUDE day_no
FROM days JOIN figures USING (day_no)
