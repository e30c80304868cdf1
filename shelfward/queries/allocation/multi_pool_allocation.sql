WITH needs AS (
    SELECT *, sum(need) OVER (PARTITION BY source_row ORDER BY mode_order) AS needed FROM mode_needs
), offered AS (
    SELECT *, greatest(pool, 0) AS stock,
        sum(greatest(pool, 0)) OVER (
            PARTITION BY source_row, mode ORDER BY pool_site <> site, pool_order) AS stocked
    FROM needs
    LEFT JOIN site_pools USING (sku)
), draws AS (
    SELECT *,
        greatest(0, least(needed, stocked) - greatest(needed - need, stocked - stock)) AS drawn
    FROM offered
)
SELECT scenario, shop_site, sku, msku, mode, need,
    {total(if(pool_site = site, drawn, 0))} AS own_qty,
    {total(if(pool_site <> site, drawn, 0))} AS borrowed_qty,
    need - {total(drawn)} AS shortfall,
    concat(
        string_agg(pool_site || ':' || drawn || '  ', '' ORDER BY pool_order)
            FILTER (pool_site <> site AND drawn > 0),
        '缺货数:' || nullif(shortfall, 0)) AS note
FROM draws
GROUP BY scenario, shop_site, sku, msku, mode, need
