SELECT * FROM ({{dq_summary}}) WHERE defect_type = 'malformed_customer_id'
