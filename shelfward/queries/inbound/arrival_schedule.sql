SELECT shop_site, sku, msku, eta, (eta - {as_of})::INTEGER AS day, {total(qty)} AS qty
FROM complete_inbound
WHERE shop_site IS NOT NULL AND sku IS NOT NULL AND msku IS NOT NULL AND eta IS NOT NULL
GROUP BY shop_site, sku, msku, eta
