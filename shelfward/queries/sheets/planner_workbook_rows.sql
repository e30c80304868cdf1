WITH exceptions AS (
    SELECT '接收中-货件详情' AS sheet, shop_site, sku, msku, qty, ship_date FROM receiving_detail
    UNION ALL
    SELECT '预计到仓日期早于当天日期的记录-详情', shop_site, sku, msku, qty, ship_date FROM overdue_detail
    UNION ALL
    SELECT '预计到仓日期早于当天日期的记录-汇总', shop_site, sku, msku, qty, NULL FROM overdue_summary
    UNION ALL
    SELECT '不计入在途的查验货件详情', shop_site, sku, msku, qty, ship_date FROM held_lines
), owners AS (
    SELECT DISTINCT shop_site, msku, coalesce(owner, '') AS owner
    FROM planning_items
    WHERE scenario IN ('base', 'base_ca')
), dealt AS (
    SELECT owner, sheet, shop_site, sku, msku, qty AS units, ship_date
    FROM exceptions
    LEFT JOIN owners USING (shop_site, msku)
    UNION ALL
    SELECT owner, '预估', shop_site, sku, msku, express + air + sea, NULL FROM main_report
    UNION ALL
    SELECT owner, replace(other_scenario, 'last', '预估VS'), shop_site, sku, msku,
        express + air + sea, NULL
    FROM scenario_comparisons
)
SELECT coalesce(owner, '') AS owner, sheet, nullif(shop_site, '') AS shop_site,
    nullif(sku, '') AS sku, nullif(msku, '') AS msku, units, ship_date
FROM dealt
