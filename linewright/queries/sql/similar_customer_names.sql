-- DuckDB measures edit distance in bytes, so each pair's characters are first mapped to single bytes.
WITH holders AS MATERIALIZED (
    SELECT DISTINCT
        customer_id, postal_code, lower(regexp_replace(trim(customer_name, ' '), ' +', ' ', 'g')) AS name
    FROM typed_order_lines
    WHERE NOT ({{missing: customer_id}} OR {{missing: customer_name}} OR {{missing: postal_code}})
),
bytes AS (SELECT string_agg(chr(code::INTEGER), '') FROM range(1, 128) AS codes (code)),
compared AS (
    SELECT
        a.customer_id AS customer_id_a,
        b.customer_id AS customer_id_b,
        postal_code,
        array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS alphabet,
        levenshtein(translate(a.name, alphabet, (FROM bytes)), translate(b.name, alphabet, (FROM bytes)))
            AS edits
    FROM holders AS a
    JOIN holders AS b USING (postal_code)
    WHERE a.customer_id < b.customer_id AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT
    customer_id_a,
    customer_id_b,
    CAST(min(edits) AS INTEGER) AS distance,
    count(DISTINCT postal_code) AS shared_postal_codes
FROM compared
WHERE edits <= 2
GROUP BY ALL
