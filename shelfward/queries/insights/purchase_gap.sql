WITH needs AS (
    SELECT scenario, sku, {total(express + air + sea)} AS need
    FROM freight_split
    JOIN planning_items USING (scenario, shop_site, sku, msku)
    WHERE ship_policy IS DISTINCT FROM '不发货'
    GROUP BY scenario, sku
), covered AS (
    SELECT scenario, sku, need, {total(net_available)} AS local_stock,
        {total(in_transit)} AS in_transit, {total(ordered)} AS ordered,
        {total(produced)} AS produced
    FROM needs
    LEFT JOIN (SELECT * FROM product_stock_normalized WHERE kind = 'local') USING (sku)
    GROUP BY scenario, sku, need
)
SELECT *, need - local_stock - in_transit - ordered - produced AS gap
FROM covered
WHERE need > 0 AND gap > 0
