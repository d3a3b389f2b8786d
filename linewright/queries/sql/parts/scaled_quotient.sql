-- @1 / @2 in units of 1 / @3, rounded half away from zero in integer arithmetic.
CAST(
    sign(@1) * sign(@2) * (
        (2 * @3 * CAST(CAST(abs(@1) AS DECIMAL(32, 4)) * 10000 AS HUGEINT)
         // nullif(CAST(CAST(abs(@2) AS DECIMAL(32, 4)) * 10000 AS HUGEINT), 0) + 1) // 2
    ) AS DECIMAL(30, 0)
)
