SELECT scenario, shop_site, sku, msku, source_row, site, owner, listing, style, tier, ship_policy,
    style_share, sku_share, horizon, express_day, air_day, sea_day
FROM offer_settings
SEMI JOIN forecast_calendar USING (scenario, site, listing)
WHERE shop_site IS NOT NULL AND sku IS NOT NULL AND msku IS NOT NULL
    AND NOT repeated AND horizon >= 1
