-- Profit as a percentage of sales.
{{quotient: 100 * sum(profit); sum(sales)}} AS profit_margin_pct
