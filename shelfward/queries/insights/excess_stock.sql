WITH safe AS (
    SELECT scenario, shop_site, sku, msku, count(*)::INTEGER AS curve_days,
        trunc(arg_max(closing, day))::BIGINT AS surplus
    FROM projected_inventory
    GROUP BY scenario, shop_site, sku, msku
    HAVING NOT bool_or(stockout)
)
SELECT scenario, shop_site, sku, msku, curve_days, opening, arriving, surplus, long_term
FROM safe
JOIN item_supply USING (shop_site, sku, msku)
JOIN offer_stock USING (shop_site, sku, msku)
WHERE surplus >= 1
