WITH episode_days AS (
    SELECT source_row, day, demand, start_day AS s, start_day + days AS e,
        express_day AS x, air_day AS a, sea_day AS z
    FROM planning_items
    JOIN stockout_episodes USING (scenario, shop_site, sku, msku)
    JOIN daily_demand USING (scenario, shop_site, sku, msku)
), served AS (
    SELECT source_row,
        sum(demand) FILTER (CASE
            WHEN e <= a THEN s > x AND day BETWEEN s AND e + 1
            WHEN s <= a THEN day >= s AND day > x AND day <= a END) AS by_express,
        sum(demand) FILTER (CASE
            WHEN e <= a THEN false
            WHEN s <= a THEN day > a AND day <= least(e, z)
            WHEN s <= z THEN day BETWEEN s AND least(e, z) END) AS by_air,
        sum(demand) FILTER (CASE
            WHEN e <= a THEN false
            WHEN s <= a OR s <= z THEN day > z AND day <= e
            ELSE day BETWEEN s AND e END) AS by_sea
    FROM episode_days
    GROUP BY source_row
)
SELECT scenario, shop_site, sku, msku, coalesce({whole_units(by_express)}, 0) AS express,
    coalesce({whole_units(by_air)}, 0) AS air, coalesce({whole_units(by_sea)}, 0) AS sea
FROM planning_items
LEFT JOIN served USING (source_row)
