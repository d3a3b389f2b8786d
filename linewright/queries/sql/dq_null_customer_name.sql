SELECT * FROM ({{dq_summary}}) WHERE defect_type = 'null_customer_name'
