WITH assigned AS (
    SELECT shop_site, sku, msku,
        if(contains(shop_site, '共享'), 0, {total(net_available)}) AS locked,
        {total(in_transit)} AS local_in_transit, {total(ordered)} AS ordered,
        {total(produced)} AS produced, {total(reserved_total)} AS reserved_total
    FROM product_stock_normalized
    WHERE kind = 'local'
    GROUP BY shop_site, sku, msku
), unassigned AS (
    SELECT sku, {total(net_available)} AS shared
    FROM product_stock_normalized
    WHERE kind = 'local' AND shop_site = '共享'
    GROUP BY sku
), filled AS (
    SELECT source_row, site, shop_site, sku, msku,
        coalesce(COLUMNS(* EXCLUDE (source_row, snapshot_date, site, shop_site, sku, msku)), 0)
    FROM (
        SELECT * FROM fba_stock_normalized
        LEFT JOIN assigned USING (shop_site, sku, msku)
        LEFT JOIN unassigned USING (sku)
        LEFT JOIN reservations_by_mode USING (shop_site, msku)
        WHERE snapshot_date = {as_of})
)
SELECT source_row, site, shop_site, sku, msku, reserved_total, reserved_express, reserved_air,
    reserved_sea, reserved_self_pickup, reserved_picked, sent, receiving,
    reserved_picked + sent + receiving AS fba_inbound, centre_transfer, centre_processing, sellable,
    fba_available, long_term, locked, shared, ordered, local_in_transit, produced,
    avg_7d, avg_15d, avg_30d
FROM filled
