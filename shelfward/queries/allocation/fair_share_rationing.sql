-- Where a pool is shared and too small, every wanted unit queues on its own.
WITH claims AS (
    SELECT scenario, shop_site, sku, msku, site, source_row, express + air + sea AS need,
        greatest(own_pool, 0) AS pool, min(source_row) OVER rivals AS pool_id,
        count(*) OVER rivals > 1 AND sum(express + air + sea) OVER rivals > pool AS contested
    FROM freight_split
    JOIN planning_items USING (scenario, shop_site, sku, msku)
    JOIN own_pool_allocation USING (scenario, shop_site, sku, msku)
    WHERE express + air + sea > 0 AND ship_policy IS DISTINCT FROM '不发货'
    WINDOW rivals AS (PARTITION BY scenario, site, sku)
), dealt AS (
    SELECT source_row
    FROM (SELECT *, unnest(range(least(need, pool))) AS turn FROM claims WHERE contested)
    QUALIFY row_number() OVER (PARTITION BY pool_id ORDER BY turn, shop_site, msku) <= pool
)
SELECT scenario, shop_site, sku, msku, site, need,
    if(contested, coalesce(units, 0), least(need, pool)) AS allocated
FROM claims
LEFT JOIN (SELECT source_row, count(*) AS units FROM dealt GROUP BY ALL) USING (source_row)
