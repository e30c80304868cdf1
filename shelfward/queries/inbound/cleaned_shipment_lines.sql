SELECT order_id, {cleaned(shipment_id)} AS shipment_id, {shop_site(warehouse)} AS shop_site,
    sku, msku, qty, variance
FROM shipment_lines
