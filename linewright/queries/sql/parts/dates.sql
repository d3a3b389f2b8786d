-- The two raw dates, typed.
{{date: order_date; '%m/%d/%Y'}} AS order_date,
{{date: ship_date; '%Y/%m/%d'}} AS ship_date
