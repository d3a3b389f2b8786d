-- An exact sum, 0 if there is nothing to add.
CAST(coalesce(sum(@1), 0) AS DECIMAL(24, 4))
