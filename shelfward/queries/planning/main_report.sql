SELECT p.*,
    (SELECT {total(variance)} FROM receiving_summary r
        WHERE NOT credited AND r.shop_site = p.shop_site AND r.msku = p.msku)
        AS uncredited_variance,
    (SELECT {total(qty)} FROM held_summary h
        WHERE h.shop_site = p.shop_site AND h.msku = p.msku) AS held_qty
FROM replenishment_plan p
WHERE scenario = 'base_ca'
