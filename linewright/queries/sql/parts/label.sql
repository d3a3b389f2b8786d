-- A trimmed label with each run of letters and digits capitalised.
CASE WHEN @1 IS NOT NULL THEN coalesce(list_aggregate(
    [upper(piece[1]) || lower(piece[2:])
     FOR piece IN regexp_extract_all(trim(@1, ' '), '[\pL\pN]+|[^\pL\pN]+')],
    'string_agg', ''
), '') END
