SELECT * FROM ({{dq_summary}}) WHERE defect_type = 'duplicate_rows'
