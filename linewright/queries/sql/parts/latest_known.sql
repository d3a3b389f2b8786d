-- The latest value of the column @1 that isn't missing.
first(@1 ORDER BY order_date DESC, row_id DESC) FILTER (NOT {{missing: @1}}) AS @1
