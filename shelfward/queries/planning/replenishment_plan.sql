WITH abroad AS (
    SELECT site, sku, {total(stock)} AS stock, {total(reserved)} AS reserved
    FROM overseas_position
    GROUP BY site, sku
), runs AS (
    SELECT scenario, shop_site, sku, msku, list(e ORDER BY episode) AS run
    FROM stockout_episodes e
    GROUP BY scenario, shop_site, sku, msku
)
SELECT i.scenario, i.shop_site, i.sku, i.msku, i.source_row, i.site, i.owner, i.listing, i.style,
    fnsku, storage_type, i.tier, demand_class, i.ship_policy, stock_policy, i.horizon,
    express_transit_days, air_transit_days, sea_transit_days,
    express_pack_days, air_pack_days, sea_pack_days,
    CASE WHEN i.ship_policy = '不发货' THEN '否'
        WHEN i.ship_policy = '发货' AND (i.sku_share IS NULL OR i.sku_share = 0)
            THEN '该SKU销占比为0'
        WHEN lost_units > 0 THEN '是' ELSE '否' END AS replenish,
    borrow, cover_on_hand, cover_fba, cover_all, cover_local, implied_rate,
    missing_input, stockout_days, first_stockout_day, lost_units, episodes, episode_text,
    coalesce(opening, 0) AS opening, coalesce(credited_variance, 0) AS credited_variance,
    coalesce(s.shipped, 0) AS shipped, coalesce(s.reserved, 0) AS reserved,
    coalesce(pickup, 0) AS pickup, coalesce(s.shipped + s.reserved, 0) AS inbound,
    express, air, sea, shippable_express, shippable_air, shippable_sea,
    shortfall_express, shortfall_air, shortfall_sea,
    coalesce(COLUMNS('^reserved_(total|express|air|sea|self_pickup)$'), 0),
    coalesce(COLUMNS('^pool_'), 0),
    coalesce(s.locked, 0) AS locked, coalesce(local_in_transit, 0) AS local_in_transit,
    coalesce(ordered, 0) AS ordered, coalesce(produced, 0) AS produced,
    coalesce(a.stock, 0) AS overseas_stock, coalesce(a.reserved, 0) AS overseas_reserved,
    coalesce(COLUMNS('^avg_'), 0),
    run[1].start_day AS episode1_start_day, run[1].days AS episode1_days,
    run[1].start_date AS episode1_start_date, run[1].end_date AS episode1_end_date,
    run[1].lost_units AS episode1_lost_units,
    run[2].start_day AS episode2_start_day, run[2].days AS episode2_days,
    run[2].start_date AS episode2_start_date, run[2].end_date AS episode2_end_date,
    run[2].lost_units AS episode2_lost_units,
    run[3].start_day AS episode3_start_day, run[3].days AS episode3_days,
    run[3].start_date AS episode3_start_date, run[3].end_date AS episode3_end_date,
    run[3].lost_units AS episode3_lost_units
FROM planning_items i
JOIN days_of_cover USING (scenario, shop_site, sku, msku)
JOIN stockout_summary USING (scenario, shop_site, sku, msku)
JOIN freight_split USING (scenario, shop_site, sku, msku)
JOIN own_pool_allocation USING (scenario, shop_site, sku, msku)
LEFT JOIN runs USING (scenario, shop_site, sku, msku)
LEFT JOIN item_supply s USING (shop_site, sku, msku)
LEFT JOIN offer_stock USING (shop_site, sku, msku)
LEFT JOIN local_stock_pools USING (sku)
LEFT JOIN abroad a ON a.site = i.site AND a.sku = i.sku
JOIN enriched_shares described ON described.source_row = i.source_row
