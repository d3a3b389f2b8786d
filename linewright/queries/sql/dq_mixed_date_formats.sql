SELECT * FROM ({{dq_summary}}) WHERE defect_type = 'mixed_date_formats'
