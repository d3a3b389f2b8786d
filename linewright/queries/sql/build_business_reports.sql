{{described: kpi_summary}}
UNION ALL {{described: sales_by_region}}
UNION ALL {{described: profitability_by_category}}
UNION ALL {{described: top_products}}
UNION ALL {{described: discount_performance}}
UNION ALL {{described: monthly_trend}}
UNION ALL
SELECT
    'business_summary',
    count(*),
    max(clean_value) FILTER (metric_name = 'total_sales'),
    max(clean_value) FILTER (metric_name = 'total_profit')
FROM ({{business_summary}})
