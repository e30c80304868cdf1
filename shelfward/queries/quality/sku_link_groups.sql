-- Searches outward from each offer's smallest SKU. The smallest origin names the group.
WITH RECURSIVE records AS (
    SELECT shop || ':' || site AS shop_site, msku, sku FROM offer_shares
    UNION SELECT shop_site, msku, sku FROM fba_stock_normalized
    UNION SELECT shop_site, msku, sku FROM cleaned_shipment_lines
), ties AS (
    SELECT sku, min(sku) OVER (PARTITION BY shop_site, msku) AS smallest
    FROM records
    WHERE shop_site IS NOT NULL AND msku IS NOT NULL
    QUALIFY sku <> smallest
), links AS MATERIALIZED (
    SELECT sku, smallest AS other FROM ties UNION SELECT smallest, sku FROM ties
), reach AS (
    SELECT smallest AS origin, smallest AS sku FROM ties
    UNION
    SELECT origin, other FROM reach JOIN links USING (sku) WHERE other > origin
)
SELECT sku, min(origin) AS group_sku, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY sku
