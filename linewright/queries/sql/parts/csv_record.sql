-- The list @1 of text values as one CSV record.
list_aggregate([
    CASE
        WHEN v IS NULL THEN ''
        WHEN v = '' OR regexp_matches(v, '[",\r\n]') THEN '"' || replace(v, '"', '""') || '"'
        ELSE v
    END
    FOR v IN @1
], 'string_agg', ',')
