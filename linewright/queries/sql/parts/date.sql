-- The date in @1, written the ISO way or in the format @2. Writing it back must give the same text.
CAST(CASE trim(@1, ' ')
    WHEN strftime(try_strptime(@1, '%Y-%m-%d'), '%Y-%m-%d') THEN try_strptime(@1, '%Y-%m-%d')
    WHEN strftime(try_strptime(@1, @2), @2) THEN try_strptime(@1, @2)
END AS DATE) + if(contains(@1, '0000'), NULL, 0)
