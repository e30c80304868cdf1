SELECT order_id, shipment_id,
    CASE WHEN e.status = '入库中' THEN 'receiving' WHEN held THEN 'held' ELSE 'moving' END
        AS handling,
    e.status, method, shop_site, sku, msku, qty, variance, ship_date, arrived_date,
    if(handling = 'moving' AND override_eta IS NOT NULL, override_eta, e.eta) AS eta
FROM shipment_etas e
JOIN order_shipments USING (order_id, shipment_id)
LEFT JOIN cleaned_shipment_lines USING (order_id, shipment_id)
LEFT JOIN inspection_rules USING (shipment_id)
