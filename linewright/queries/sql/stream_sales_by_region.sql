SELECT region, {{volume}}, {{margin}} FROM ({{merge_feed_upsert}}) GROUP BY ALL
