WITH seller AS (
    SELECT shop_site, sku, msku, {total(qty)} AS qty
    FROM active_shipment_lines
    WHERE handling <> 'receiving' AND shop_site IS NOT NULL AND sku IS NOT NULL AND msku IS NOT NULL
    GROUP BY shop_site, sku, msku
)
SELECT shop_site, sku, msku, coalesce(sent, 0) AS marketplace_qty, coalesce(qty, 0) AS seller_qty,
    seller_qty - marketplace_qty AS difference,
    CASE WHEN source_row IS NULL THEN 'seller' WHEN qty IS NULL THEN 'marketplace' ELSE 'both' END
        AS found_in
FROM offer_stock
FULL JOIN seller USING (shop_site, sku, msku)
WHERE difference <> 0
