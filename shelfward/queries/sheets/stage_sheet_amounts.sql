WITH listed AS (
    SELECT '发货列表-' || scenario AS sheet, shop_site AS label, sku, msku, NULL::DATE AS eta,
        lost_units AS amount
    FROM replenishment_plan
    UNION ALL
    SELECT '库存汇总', shop_site, sku, msku, NULL, fba_available FROM inventory_position
    UNION ALL
    SELECT '本地仓库存透视', NULL, sku, NULL, NULL, pool_shared FROM local_stock_pools
    UNION ALL
    SELECT '海外仓库存', site, sku, NULL, NULL, {total(stock)} FROM overseas_position GROUP BY site, sku
    UNION ALL
    SELECT '在途货件-正常', shop_site || '_FBA', sku, msku, eta, qty FROM complete_inbound
    UNION ALL
    SELECT '不计入在途的查验货件MSKU汇总', shop_site || '_FBA', sku, msku, NULL, qty FROM held_summary
    UNION ALL
    SELECT '接收中-汇总', shop_site, sku, msku, NULL, variance FROM receiving_summary
    UNION ALL
    SELECT '预占超过15天', transfer_id, NULL, NULL, NULL, age_days FROM stale_reservations
)
SELECT sheet, nullif(label, '') AS label, nullif(sku, '') AS sku, nullif(msku, '') AS msku, eta, amount
FROM listed
