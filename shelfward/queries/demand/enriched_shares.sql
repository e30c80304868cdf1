WITH facts AS (
    SELECT * FROM offer_catalog
    QUALIFY row_number() OVER (PARTITION BY shop_site, msku ORDER BY source_row) = 1
), site_labels AS (
    SELECT scenario, sku,
        string_agg(DISTINCT site || '：' || tier, ';' ORDER BY site || '：' || tier) AS tier_labels,
        string_agg(DISTINCT site || '：' || demand_class, ';' ORDER BY site || '：' || demand_class)
            AS demand_labels
    FROM offer_shares
    GROUP BY scenario, sku
)
SELECT s.* EXCLUDE (source_file)
        REPLACE ({number(style_share)} AS style_share, {number(sku_share)} AS sku_share),
    s.shop || ':' || s.site AS shop_site,
    f.brand, f.fnsku, f.storage_type, f.category, f.category_a, f.category_b,
    l.tier_labels, l.demand_labels
FROM offer_shares s
LEFT JOIN facts f ON f.shop_site = s.shop || ':' || s.site AND f.msku = s.msku
LEFT JOIN site_labels l ON l.scenario = s.scenario AND l.sku = s.sku
