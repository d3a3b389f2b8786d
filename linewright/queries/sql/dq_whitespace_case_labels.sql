SELECT * FROM ({{dq_summary}}) WHERE defect_type = 'whitespace_case_labels'
