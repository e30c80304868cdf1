WITH incoming AS (
    SELECT shop_site, sku, msku,
        {total(if(eta IS NULL, 0, qty))} AS arriving,
        {total(if(status = '已出运', qty, 0))} AS shipped,
        {total(if(status = '未出库', qty, 0))} AS reserved,
        {total(if(status = '提货中', qty, 0))} AS pickup
    FROM complete_inbound
    WHERE shop_site IS NOT NULL AND sku IS NOT NULL AND msku IS NOT NULL
    GROUP BY shop_site, sku, msku
), on_hand AS (
    SELECT shop_site, sku, msku, fba_available, locked, coalesce(variance, 0) AS credited_variance
    FROM offer_stock
    LEFT JOIN (SELECT * FROM receiving_summary WHERE credited) USING (shop_site, sku, msku)
)
SELECT shop_site, sku, msku, fba_available + credited_variance AS opening,
    coalesce(credited_variance, 0) AS credited_variance, coalesce(locked, 0) AS locked,
    coalesce(arriving, 0) AS arriving, coalesce(shipped, 0) AS shipped,
    coalesce(reserved, 0) AS reserved, coalesce(pickup, 0) AS pickup
FROM on_hand
FULL JOIN incoming USING (shop_site, sku, msku)
