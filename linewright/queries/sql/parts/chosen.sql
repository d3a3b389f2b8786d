-- The least survivor of the table @1 for each value of the columns @2.
SELECT DISTINCT ON (@2) *
FROM ({{converted: @1}})
WHERE fault IS NULL
ORDER BY {{line_columns}}
