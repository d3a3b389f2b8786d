SELECT region, {{volume}}, {{margin}} FROM ({{clean_orders}}) GROUP BY ALL
