SELECT * FROM (
    SELECT scenario, shop_site, sku, msku, source_row, site, ship_policy,
        unnest(['express', 'air', 'sea']) AS mode, unnest([1, 2, 3]) AS mode_order,
        unnest([express, air, sea]) AS need
    FROM freight_split
    JOIN planning_items USING (scenario, shop_site, sku, msku))
WHERE need > 0
