SELECT warehouse, sku, count(*) AS estimated_lines,
    (sum(count(*)) OVER (PARTITION BY warehouse))::BIGINT AS warehouse_lines
FROM shipment_lines
WHERE warehouse IS NOT NULL AND sku IS NOT NULL
GROUP BY warehouse, sku
QUALIFY 50 * estimated_lines >= warehouse_lines
