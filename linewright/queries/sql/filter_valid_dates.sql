SELECT * FROM ({{parse_dates}}) WHERE ship_date >= order_date
