WITH sold AS (
    SELECT unnest([15, 30]) AS window_days, shop_site, sku, msku, i.site, listing, style,
        unnest([greatest(avg_15d, 0), greatest(avg_30d, 0)]) AS item_rate
    FROM planning_items i
    LEFT JOIN offer_stock USING (shop_site, sku, msku)
    WHERE scenario = 'base'
), summed AS (
    SELECT *, sum(item_rate) OVER (PARTITION BY window_days, site, listing) AS listing_rate,
        sum(item_rate) OVER (PARTITION BY window_days, site, listing, style) AS style_rate
    FROM sold
)
SELECT * EXCLUDE (style_rate), if(listing_rate = 0, 0, style_rate / listing_rate) AS style_share,
    if(style_rate = 0, 0, item_rate / style_rate) AS sku_share
FROM summed
