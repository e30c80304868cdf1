-- The one position row that counts for each offer.
SELECT * FROM inventory_position
WHERE sku IS NOT NULL AND msku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shop_site, sku, msku ORDER BY source_row) = 1
