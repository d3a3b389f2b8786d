{{clean_orders}}
