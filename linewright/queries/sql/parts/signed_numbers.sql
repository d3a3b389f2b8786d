-- The four raw numbers, typed, with their signs.
{{amount: {{bare: sales}} }} AS sales,
if(regexp_full_match(quantity, ' *-?[0-9]+ *'),
   nullif(TRY_CAST(quantity AS INTEGER), -2147483648), NULL) AS quantity,
TRY_CAST({{amount: trim(discount, ' ')}} AS DECIMAL(6, 4)) AS discount,
{{amount: {{bare: profit}} }} AS profit
