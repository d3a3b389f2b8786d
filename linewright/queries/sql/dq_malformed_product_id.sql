SELECT * FROM ({{dq_summary}}) WHERE defect_type = 'malformed_product_id'
