WITH clean AS MATERIALIZED ({{clean_orders}}),
kpi AS MATERIALIZED ({{kpi_summary}}),
lines AS (SELECT count(*) FROM clean),
figures (check_name, actual, expected) AS (
    SELECT 'row_count', (FROM lines), count(DISTINCT row_id)
    FROM ({{converted: raw_order_lines}}) WHERE fault IS NULL
    UNION ALL SELECT 'value_rules', count(*), 0
    FROM clean WHERE NOT (sales >= 0 AND quantity > 0 AND discount BETWEEN 0 AND 1)
    UNION ALL SELECT 'unique_key', count(*) - count(DISTINCT row_id), 0 FROM clean
    UNION ALL SELECT 'kpi_orders', (SELECT total_orders FROM kpi), count(DISTINCT order_id) FROM clean
    UNION ALL SELECT 'kpi_sales', (SELECT total_sales FROM kpi), {{money: sum(sales)}} FROM clean
    UNION ALL SELECT 'kpi_profit', (SELECT total_profit FROM kpi), {{money: sum(profit)}} FROM clean
    UNION ALL SELECT 'region_lines', {{total: line_items}}, (FROM lines) FROM ({{sales_by_region}})
    UNION ALL SELECT 'category_lines', {{total: line_items}}, (FROM lines)
    FROM ({{profitability_by_category}})
    UNION ALL SELECT 'band_lines', {{total: line_items}}, (FROM lines) FROM ({{discount_performance}})
    UNION ALL SELECT 'month_lines', {{total: line_items}}, (FROM lines) FROM ({{monthly_trend}})
    UNION ALL SELECT 'cleaning_changed_sales', dirty_value, clean_value
    FROM ({{business_summary}}) WHERE metric_name = 'total_sales'
)
SELECT *, if(check_name = 'cleaning_changed_sales', actual <> expected, actual = expected) AS passed
FROM (
    SELECT check_name, {{total: actual}} AS actual, {{total: expected}} AS expected
    FROM figures GROUP BY ALL
)
