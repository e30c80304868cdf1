WITH unseen AS (
    SELECT scenario, shop_site, sku, msku, opening, arriving
    FROM item_supply
    CROSS JOIN (SELECT DISTINCT scenario FROM offer_shares)
    ANTI JOIN planning_items USING (scenario, shop_site, sku, msku)
    WHERE opening > 0 OR arriving > 0
), candidates AS (
    SELECT scenario, shop || ':' || site AS shop_site, sku, msku, source_row, source_file
    FROM offer_shares
    WHERE shop || site || sku || msku IS NOT NULL
), matched AS (
    SELECT u.*, source_row, source_file,
        CASE WHEN source_row IS NULL THEN 4
            WHEN (c.shop_site, c.sku, c.msku) = (u.shop_site, u.sku, u.msku) THEN 1
            WHEN {caseless(c.sku)} = {caseless(u.sku)} THEN 2 ELSE 3 END AS distance
    FROM unseen u
    LEFT JOIN candidates c ON c.scenario = u.scenario
        AND {caseless(c.shop_site)} = {caseless(u.shop_site)}
        AND {caseless(c.msku)} = {caseless(u.msku)}
)
SELECT scenario, shop_site, sku, msku, opening, arriving,
    ['rejected', 'misspelt', 'other_sku', 'no_settings'][distance] AS reason, source_row, source_file
FROM matched
QUALIFY row_number() OVER (
    PARTITION BY scenario, shop_site, sku, msku ORDER BY distance, source_row) = 1
