SELECT order_id, shipment_id, country, method, pickup_date, sku, qty
FROM cleaned_shipment_lines
JOIN order_shipments USING (order_id, shipment_id)
WHERE pickup_date IS NOT NULL AND status IS DISTINCT FROM '已作废'
