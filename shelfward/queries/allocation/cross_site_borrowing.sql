WITH RECURSIVE needs AS (
    SELECT scenario, sku, site, express + air + sea AS need
    FROM freight_split
    JOIN planning_items USING (scenario, shop_site, sku, msku)
    WHERE ship_policy IS DISTINCT FROM '不发货'
), ledger AS (
    SELECT scenario, sku, 0 AS step, pool_site,
        greatest(pool, 0) - {total(if(site = pool_site, need, 0))} AS balance, 0::BIGINT AS received
    FROM needs
    JOIN site_pools USING (sku)
    WHERE pool_site <> '共享'
    GROUP BY scenario, sku, pool_site, pool
    UNION ALL
    SELECT scenario, sku, step + 1, pool_site, balance + direction * qty, direction * qty
    FROM (
        SELECT *, least(-min(balance) OVER sites, max(balance) OVER sites) AS qty,
            CASE WHEN row_number() OVER (sites ORDER BY balance, pool_site) = 1 THEN 1
                WHEN row_number() OVER (sites ORDER BY balance DESC, pool_site) = 1 THEN -1
                ELSE 0 END AS direction
        FROM ledger
        WINDOW sites AS (PARTITION BY scenario, sku))
    WHERE qty > 0
)
SELECT scenario, sku, step, arg_min(pool_site, received) AS from_site,
    arg_max(pool_site, received) AS to_site, max(received) AS qty
FROM ledger
WHERE step > 0
GROUP BY scenario, sku, step
