WITH factory AS (
    SELECT platform_site, sku, msku, {total(ordered)} AS ordered, {total(in_transit)} AS in_transit
    FROM product_stock
    WHERE warehouse = '供应商成品本地仓'
    GROUP BY platform_site, sku, msku
), kept AS (
    SELECT *, contains(warehouse, '广州仓') AS hub,
        CASE WHEN platform_site = '共享' AND warehouse = 'TK本地仓'
            THEN 'TIKTOK:TK本地仓:TK本地仓' ELSE platform_site END AS holder
    FROM product_stock
    WHERE regexp_matches(warehouse, '广州仓|海外仓|B端|TK本地仓|易速达美东GA仓|顺丰SF')
)
SELECT warehouse,
    CASE WHEN regexp_matches(warehouse, '海外|易速达美东GA仓|顺丰SF') THEN 'overseas'
        WHEN contains(warehouse, 'B端') THEN 'wholesale' ELSE 'local' END AS kind,
    CASE WHEN holder = '共享' THEN holder ELSE holder[8:] END AS shop_site,
    split_part(holder, ':', -1) AS site, k.sku, k.msku, k.ordered,
    k.in_transit + if(hub, coalesce(f.in_transit, 0), 0) AS in_transit,
    if(hub, coalesce(f.ordered, 0), 0) AS produced,
    available - reserved_unprocessed AS net_available,
    reserved_unprocessed + reserved_processed AS reserved_total
FROM kept k
LEFT JOIN factory f ON f.platform_site IS NOT DISTINCT FROM k.platform_site
    AND f.sku IS NOT DISTINCT FROM k.sku AND f.msku IS NOT DISTINCT FROM k.msku
