SELECT * FROM ({{constraint_violations}}) WHERE starts_with(constraint_name, 'not_null_')
