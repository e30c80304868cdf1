WITH listing_days AS (
    SELECT scenario, site, listing, unnest(range(first_day, first_day + days)) AS day, daily_units
    FROM forecast_calendar
)
SELECT scenario, shop_site, sku, msku, horizon, count(*)::INTEGER AS forecast_days,
    trunc(round(sum(daily_units * style_share * sku_share), 6))::BIGINT AS units
FROM planning_items
JOIN listing_days USING (scenario, site, listing)
WHERE day < horizon
GROUP BY scenario, shop_site, sku, msku, horizon
