-- @1 / @2, exactly rounded to two places.
CAST({{scaled_quotient: @1; @2; 100}} * 0.01 AS DECIMAL(23, 2))
