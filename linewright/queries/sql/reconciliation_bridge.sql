WITH lines AS MATERIALIZED (
    SELECT
        *,
        {{dirty_amount: raw.sales}} AS dirty_sales,
        {{dirty_amount: raw.profit}} AS dirty_profit,
        row_number() OVER (PARTITION BY row_id, fault ORDER BY {{line_columns}}) AS copy
    FROM ({{converted: raw_order_lines}})
)
SELECT
    'dirty_total' AS step,
    count(*) AS line_items,
    {{total: dirty_sales}} AS sales,
    {{total: dirty_profit}} AS profit
FROM lines
UNION ALL
SELECT 'rejected_rows', -count(*), {{total: -dirty_sales}}, {{total: -dirty_profit}}
FROM lines WHERE fault IS NOT NULL
UNION ALL
SELECT
    'padded_amounts',
    0,
    {{total: if(contains(raw.sales, ' '), signed_sales, 0)}},
    {{total: if(contains(raw.profit, ' '), profit, 0)}}
FROM lines WHERE fault IS NULL
UNION ALL
SELECT 'sign_repair', 0, {{total: sales - signed_sales}}, 0 FROM lines WHERE fault IS NULL
UNION ALL
SELECT 'duplicates', -count(*), {{total: -sales}}, {{total: -profit}}
FROM lines WHERE fault IS NULL AND copy > 1
UNION ALL
SELECT 'clean_total', count(*), {{total: sales}}, {{total: profit}}
FROM lines WHERE fault IS NULL AND copy = 1
