{{exported: dq_summary; defect_type,issue_count,detected; defect_type}}
UNION ALL {{exported:
    business_summary;
    metric_name,dirty_value,clean_value,absolute_impact,relative_impact_pct;
    metric_name}}
UNION ALL {{exported:
    kpi_summary;
    total_orders,unique_customers,total_sales,total_profit,profit_margin_pct,average_order_value,total_units_sold,avg_fulfillment_days;
    total_orders}}
UNION ALL {{exported:
    sales_by_region;
    region,orders,line_items,total_sales,total_profit,profit_margin_pct;
    total_sales DESC, region}}
UNION ALL {{exported:
    profitability_by_category;
    category,sub_category,orders,line_items,total_sales,total_profit,profit_margin_pct,avg_discount_pct;
    total_profit, category, sub_category}}
UNION ALL {{exported:
    top_products;
    product_name,sub_category,orders,line_items,total_sales,total_profit;
    total_sales DESC, product_name, sub_category}}
UNION ALL {{exported:
    discount_performance;
    discount_band,line_items,total_sales,total_profit,profit_margin_pct;
    list_position(['No', 'Low', 'Medium', 'High'], split_part(discount_band, ' ', 1))}}
UNION ALL {{exported: monthly_trend; month,orders,line_items,total_sales,total_profit; month}}
