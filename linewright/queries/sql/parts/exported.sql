-- The records of the report @1, with the header @2, in the order @3.
SELECT '@1' AS report_name, CAST(0 AS BIGINT) AS position, '@2' AS record
UNION ALL
SELECT '@1', row_number() OVER (ORDER BY @3), {{csv_record: fields}}
FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS fields FROM ({{@1}}))
