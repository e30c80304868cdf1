WITH RECURSIVE flows AS MATERIALIZED (
    SELECT source_row AS item, day, demand, coalesce(qty, 0) AS arrivals, opening
    FROM unbounded_demand
    JOIN item_supply USING (shop_site, sku, msku)
    LEFT JOIN arrival_schedule USING (shop_site, sku, msku, day)
    WHERE (manual OR day < horizon) AND demand IS NOT NULL AND opening IS NOT NULL
), walk AS (
    SELECT item, day, demand, arrivals, opening + arrivals - demand AS balance
    FROM flows
    WHERE day = 0
    UNION ALL
    SELECT f.item, f.day, f.demand, f.arrivals, greatest(w.balance, 0) + f.arrivals - f.demand
    FROM walk w
    JOIN flows f ON f.item = w.item AND f.day = w.day + 1
)
SELECT scenario, shop_site, sku, msku, day, demand, arrivals, greatest(balance, 0) AS closing,
    greatest(-balance, 0) AS lost, round(balance, 6) <= 0 AS stockout
FROM walk
JOIN planning_items ON source_row = item
