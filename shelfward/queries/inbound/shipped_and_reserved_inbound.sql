SELECT 'shipment' AS source, shop_site || '_FBA' AS warehouse, shop_site, sku, msku, qty,
    CASE WHEN eta < {as_of} THEN eta + 7 ELSE eta END AS eta, ship_date, status, method,
    shipment_id, order_id, NULL::VARCHAR AS transfer_id
FROM active_shipment_lines
WHERE handling = 'moving'
UNION ALL
SELECT 'reservation', shop_site || '_FBA', shop_site, sku, msku, qty, eta, ship_date, '未出库',
    r.method, coalesce(nullif(shipment_id, ''), '预占单无ShipmentId'),
    coalesce(nullif(shipment_id, ''), '预占单无发货单号'), transfer_id
FROM transfer_lines
JOIN reservation_etas r USING (transfer_id)
WHERE qty > 0 AND NOT stale
