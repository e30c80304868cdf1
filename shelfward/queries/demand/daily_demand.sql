SELECT scenario, shop_site, sku, msku, day, demand, manual
FROM unbounded_demand
WHERE manual OR day < horizon
