WITH bands (discount_band, above, up_to) AS (
    VALUES
        ('No discount', -1, 0),
        ('Low (0-10%)', 0, 0.10),
        ('Medium (10-20%)', 0.10, 0.20),
        ('High (>20%)', 0.20, 100)
)
SELECT * EXCLUDE orders
FROM (
    SELECT discount_band, {{volume}}, {{margin}}
    FROM ({{clean_orders}})
    JOIN bands ON discount > above AND discount <= up_to
    GROUP BY ALL
)
