-- @1 / @2, exactly rounded to one place.
CAST({{scaled_quotient: @1; @2; 10}} * 0.1 AS DECIMAL(23, 1))
