SELECT scenario, shop_site, sku, msku, mode, site, need,
    least(need, greatest(0, own_pool + need - sum(need) OVER (
        PARTITION BY scenario, site, sku ORDER BY mode_order, first_stockout_day, shop_site, msku
    )))::BIGINT AS allocated,
    need - allocated AS shortfall
FROM mode_needs
JOIN own_pool_allocation USING (scenario, shop_site, sku, msku)
JOIN stockout_summary USING (scenario, shop_site, sku, msku)
WHERE ship_policy IS DISTINCT FROM '不发货'
