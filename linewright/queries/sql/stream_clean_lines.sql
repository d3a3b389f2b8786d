SELECT DISTINCT changed_at, {{line_columns}} FROM ({{usable_feed}})
