WITH entries AS (
    SELECT 'shipment' AS source, l.order_id AS document_id, shop_site, sku, msku, qty,
        CASE WHEN h.order_id IS NULL THEN 'no_header'
            WHEN (status IN ('已出运', '入库中', '提货中') AND contains(destination, 'FBA')) IS NOT TRUE
                THEN 'inactive'
            WHEN l.order_id NOT IN (SELECT order_id FROM order_shipments) THEN 'unequal_lists'
            WHEN handling IS NULL THEN 'unlisted'
            WHEN handling <> 'moving' THEN handling END AS reason,
        if(eta < {as_of}, eta + 7, eta) AS eta
    FROM cleaned_shipment_lines l
    LEFT JOIN shipment_headers h ON h.order_id = l.order_id
    LEFT JOIN (SELECT DISTINCT order_id, shipment_id, handling, eta FROM active_shipment_lines) a
        ON a.order_id = l.order_id AND a.shipment_id = l.shipment_id
    UNION ALL
    SELECT 'reservation', l.transfer_id, shop_site, sku, msku, qty,
        CASE WHEN l.transfer_id NOT IN (SELECT transfer_id FROM transfer_headers) THEN 'no_header'
            WHEN r.transfer_id IS NULL THEN 'inactive'
            WHEN stale THEN 'stale'
            WHEN (qty > 0) IS NOT TRUE THEN 'no_qty' END,
        eta
    FROM transfer_lines l
    LEFT JOIN reservation_etas r ON r.transfer_id = l.transfer_id
    WHERE l.dispatch_status IS DISTINCT FROM '已出库'
    UNION ALL
    SELECT source, transfer_id, shop_site, sku, msku, qty, NULL, eta
    FROM complete_inbound
    WHERE source = 'dispatched'
)
SELECT source, document_id, sku, msku, qty,
    CASE WHEN reason IS NOT NULL THEN reason
        WHEN shop_site IS NULL OR sku IS NULL OR msku IS NULL THEN 'null_key'
        WHEN eta IS NULL THEN 'no_eta'
        WHEN eta < {as_of} THEN 'past'
        ELSE 'due' END AS outcome,
    if(reason IS NULL, eta, NULL) AS eta
FROM entries
