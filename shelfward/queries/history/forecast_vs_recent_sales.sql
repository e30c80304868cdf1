SELECT scenario, i.site, listing, count(*) AS item_count, daily_units AS forecast_rate,
    sum(greatest(avg_30d, 0)) AS recent_rate, daily_units / nullif(recent_rate, 0) AS ratio
FROM planning_items i
JOIN forecast_calendar USING (scenario, site, listing)
LEFT JOIN offer_stock USING (shop_site, sku, msku)
WHERE month = date_trunc('month', {as_of})
GROUP BY scenario, i.site, listing, daily_units
