WITH gaps AS (
    SELECT country, carrier, channel, region, leg, count(*) AS blocked
    FROM missing_lead_times
    JOIN (VALUES (1, '入库-离港'), (2, '离港-到港'), (3, '到港-签收')) legs(leg, name)
        ON contains(missing_legs, name)
    WHERE region IS NOT NULL
    GROUP BY ALL
), nearest AS (
    SELECT g.*, days,
        CASE WHEN days IS NULL THEN 4 WHEN o.country <> g.country THEN 3
            WHEN o.carrier = g.carrier AND o.region = g.region THEN 1 ELSE 2 END AS distance
    FROM gaps g
    LEFT JOIN observed_legs o ON o.leg = g.leg AND o.channel = g.channel
    QUALIFY distance = min(distance) OVER (
        PARTITION BY g.country, g.carrier, g.channel, g.region, g.leg)
)
SELECT country, carrier, channel, region, leg, blocked,
    ['lane', 'country', 'channel', 'none'][distance] AS basis, count(days) AS observations,
    quantile_disc(days, 0.5) AS proposed_days
FROM nearest
GROUP BY ALL
