SELECT scenario, site,
    (row_number() OVER (
        PARTITION BY scenario, site
        ORDER BY lost_units DESC, first_stockout_day, shop_site, sku, msku
    ))::INTEGER AS "position",
    shop_site, sku, msku, owner, lost_units, first_stockout_day, stockout_days
FROM stockout_summary
JOIN planning_items USING (scenario, shop_site, sku, msku)
WHERE lost_units > 0 AND ship_policy IS DISTINCT FROM '不发货'
QUALIFY "position" <= 20
