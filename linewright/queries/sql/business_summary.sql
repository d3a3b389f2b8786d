WITH dirty AS (
    SELECT [count(*), sum({{dirty_amount: sales}}), sum({{dirty_amount: profit}})]
    FROM raw_order_lines
),
clean AS (SELECT [count(*), sum(sales), sum(profit)] FROM ({{clean_orders}})),
metrics AS (
    SELECT
        unnest(['total_line_items', 'total_sales', 'total_profit']) AS metric_name,
        CAST(unnest((FROM dirty)) AS DECIMAL(24, 4)) AS dirty_value,
        CAST(unnest((FROM clean)) AS DECIMAL(24, 4)) AS clean_value
)
SELECT
    *,
    {{money: dirty_value - clean_value}} AS absolute_impact,
    {{quotient: 100 * (dirty_value - clean_value); clean_value}} AS relative_impact_pct
FROM metrics
