SELECT * FROM shipped_and_reserved_inbound
UNION ALL
SELECT 'dispatched', replace(platform_site, 'AMAZON:', '') || '_FBA',
    replace(platform_site, 'AMAZON:', ''), sku, msku, qty,
    dispatched_on + CASE WHEN l.method = '空运' THEN 15 ELSE 25 END, dispatched_on, '已出运',
    l.method, 'JP头程出库无ShipmentId', '调拨单号：' || transfer_id, transfer_id
FROM transfer_lines l
LEFT JOIN transfer_headers USING (transfer_id)
WHERE l.dispatch_status = '已出库'
