WITH compared AS (
    SELECT o.*, [leg1, leg2, leg3][leg] AS standard_days
    FROM observed_legs o
    LEFT JOIN standard_lanes USING (country, carrier, channel, region)
)
SELECT country, carrier, channel, region, leg, count(*) AS shipments, avg(days) AS mean_days,
    quantile_disc(days, 0.5) AS median_days, standard_days,
    avg((days > standard_days)::INTEGER) AS late_share
FROM compared
GROUP BY country, carrier, channel, region, leg, standard_days
