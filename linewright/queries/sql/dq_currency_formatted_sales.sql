SELECT * FROM ({{dq_summary}}) WHERE defect_type = 'currency_formatted_sales'
