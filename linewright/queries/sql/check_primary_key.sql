SELECT * FROM ({{constraint_violations}}) WHERE constraint_name = 'primary_key'
