-- An amount rounded to cents.
CAST(round(@1, 2) AS DECIMAL(23, 2))
