SELECT * FROM ({{dq_summary}}) WHERE defect_type = 'malformed_order_id'
