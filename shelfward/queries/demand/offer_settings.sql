SELECT * REPLACE (
        coalesce(horizon,
            CASE WHEN tier IN ('短尾', '中尾') THEN 120 WHEN tier IN ('长尾', '迭代') THEN 105 END)
            AS horizon,
        coalesce(express_day, 5) AS express_day,
        coalesce(air_day, 20) AS air_day,
        coalesce(sea_day, 60) AS sea_day,
        {number(style_share)} AS style_share,
        {number(sku_share)} AS sku_share),
    shop || ':' || site AS shop_site,
    source_row > min(source_row) OVER (PARTITION BY scenario, shop || ':' || site, sku, msku)
        AS repeated
FROM offer_shares
