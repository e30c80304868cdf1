WITH pooled AS (
    SELECT scenario, shop_site, sku, msku, site, ship_policy, express, air, sea,
        {total(if(pool_site = site, pool, 0))} AS own_pool,
        {total(if(pool_site <> site, pool, 0))} AS other_pools
    FROM freight_split
    JOIN planning_items USING (scenario, shop_site, sku, msku)
    LEFT JOIN (SELECT * FROM site_pools WHERE pool_site <> '共享') USING (sku)
    GROUP BY ALL
), served AS (
    SELECT *,
        least(greatest(express, 0), greatest(own_pool, 0)) AS to_express,
        least(greatest(air, 0), greatest(own_pool, 0) - to_express) AS to_air,
        least(greatest(sea, 0), greatest(own_pool, 0) - to_express - to_air) AS to_sea,
        greatest(express, 0) - to_express AS shortfall_express,
        greatest(air, 0) - to_air AS shortfall_air,
        greatest(sea, 0) - to_sea AS shortfall_sea
    FROM pooled
)
SELECT scenario, shop_site, sku, msku, own_pool,
    express - shortfall_express AS shippable_express, air - shortfall_air AS shippable_air,
    sea - shortfall_sea AS shippable_sea, shortfall_express, shortfall_air, shortfall_sea,
    site IN ('CA', 'DE', 'JP', 'UK', 'US', 'TK本地仓') AND express + air + sea > 0
        AND express + air + sea > own_pool AND other_pools > 0
        AND ship_policy IS DISTINCT FROM '不发货' AS borrow
FROM served
