SELECT *, issue_count AS detected FROM ({{issues: raw_order_lines}})
