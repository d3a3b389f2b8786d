-- Text as a signed amount, or null.
if({{is_decimal: @1}}, TRY_CAST(TRY_CAST(@1 AS DECIMAL(18, 4)) AS DECIMAL(14, 4)), NULL)
