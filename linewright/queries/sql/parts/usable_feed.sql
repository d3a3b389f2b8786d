-- The feed rows that may enter the ledger, cleaned.
FROM ({{converted: order_line_feed}})
WHERE fault IS NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
  AND quantity > 0 AND discount <= 1
