SELECT * FROM ({{dq_summary}}) WHERE defect_type = 'negative_sales'
