SELECT source_row, snapshot_date,
    right({shop_site(warehouse)}, 2) AS site, {shop_site(warehouse)} AS shop_site, sku, msku,
    inbound_processing + inbound_shipped AS sent, inbound_receiving AS receiving,
    centre_transfer, centre_processing, sellable, available AS fba_available,
    coalesce(age_271_330, 0) + coalesce(age_331_365, 0) + coalesce(age_over_365, 0) AS long_term,
    {number(avg_7d)} AS avg_7d, {number(avg_15d)} AS avg_15d,
    {number(avg_30d)} AS avg_30d
FROM fba_stock
WHERE NOT contains(warehouse, 'MX_FBA') AND NOT contains(coalesce(msku, ''), 'amzn')
