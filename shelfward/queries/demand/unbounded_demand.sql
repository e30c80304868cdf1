-- Each item's demand on every day that has a forecast or a hand-set rate, whatever its horizon.
WITH listing_days AS (
    SELECT scenario, site, listing, unnest(range(first_day, first_day + days)) AS day,
        daily_units AS rate, false AS manual
    FROM forecast_calendar
    UNION ALL
    SELECT scenario, site, listing, unnest(range(first_day, first_day + days)), rate, true
    FROM manual_demand_segments
)
SELECT scenario, shop_site, sku, msku, source_row, horizon, day::INTEGER AS day,
    rate * style_share * sku_share AS demand, manual
FROM planning_items
JOIN listing_days USING (scenario, site, listing)
WHERE NOT manual OR style_share * sku_share IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_row, day ORDER BY manual DESC) = 1
