WITH loads AS (
    SELECT order_id, shipment_id, eta, shop_site, sku, msku, {total(qty)} AS qty
    FROM shipped_and_reserved_inbound
    WHERE source = 'shipment' AND eta > {as_of} AND qty > 0
    GROUP BY order_id, shipment_id, eta, shop_site, sku, msku
), savings AS (
    SELECT scenario, order_id, shipment_id, eta, least(qty, {whole_units(sum(lost))}) AS saving
    FROM loads
    JOIN daily_balances USING (shop_site, sku, msku)
    WHERE {as_of} + day < eta
    GROUP BY scenario, order_id, shipment_id, eta, shop_site, sku, msku, qty
)
SELECT scenario, order_id, shipment_id, eta,
    count(*) AS items_at_risk, {total(saving)} AS saved_units
FROM savings
WHERE saving > 0
GROUP BY scenario, order_id, shipment_id, eta
