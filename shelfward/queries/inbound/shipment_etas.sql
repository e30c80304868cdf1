WITH routes AS (
    SELECT order_id, shipment_id, status, t.source_row IS NOT NULL AS tracked, country,
        if(tracked, t.carrier, s.carrier) AS carrier, if(tracked, t.channel, s.method) AS channel,
        region, coalesce(intake_date, pickup_date) AS ship_date, leg1, leg2, leg3
    FROM order_shipments s
    LEFT JOIN tracking_milestones t USING (shipment_id)
    WHERE active
), timed AS (
    SELECT r.* REPLACE (
        coalesce(r.leg1, l.leg1) AS leg1,
        coalesce(r.leg2, l.leg2) AS leg2,
        coalesce(r.leg3, l.leg3) AS leg3)
    FROM routes r
    LEFT JOIN standard_lanes l USING (country, carrier, channel, region)
)
SELECT *, ship_date + leg1 + leg2 + leg3 AS eta FROM timed
