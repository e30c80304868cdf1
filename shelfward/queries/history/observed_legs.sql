SELECT * EXCLUDE (ended)
FROM (
    SELECT s.country, t.carrier, t.channel, s.region, unnest([1, 2, 3]) AS leg,
        unnest([t.leg1, t.leg2, t.leg3]) AS days,
        unnest([departed_date, port_date, delivered_date]) AS ended
    FROM order_shipments s
    JOIN tracking_milestones t USING (shipment_id)
    WHERE s.region IS NOT NULL
)
WHERE days >= 0 AND ended <= {as_of}
