WITH RECURSIVE sent AS MATERIALIZED (
    SELECT source_row AS item, {total(need)} AS need, {total(allocated)} AS allocated,
        CASE mode WHEN 'express' THEN express_day WHEN 'air' THEN air_day ELSE sea_day END
            + 1::BIGINT AS day
    FROM contended_pool_allocation
    JOIN planning_items USING (scenario, shop_site, sku, msku)
    GROUP BY ALL
), landings AS MATERIALIZED (
    SELECT source_row AS item, b.day, demand, opening,
        arrivals + coalesce(allocated, 0) AS allocated, arrivals + coalesce(need, 0) AS needed
    FROM daily_balances b
    JOIN planning_items USING (scenario, shop_site, sku, msku)
    JOIN item_supply USING (shop_site, sku, msku)
    LEFT JOIN sent ON item = source_row AND sent.day = b.day
), rerun AS (
    SELECT item, day, opening + allocated - demand AS after, opening + needed - demand AS supplied
    FROM landings
    WHERE day = 0
    UNION ALL
    SELECT l.item, l.day, greatest(after, 0) + allocated - demand,
        greatest(supplied, 0) + needed - demand
    FROM rerun r
    JOIN landings l ON l.item = r.item AND l.day = r.day + 1
), outcomes AS (
    SELECT item, sum(greatest(-after, 0)) AS lost_after, sum(greatest(-supplied, 0)) AS lost_anyway,
        count(*) FILTER (round(after, 6) <= 0) AS dry_days,
        min(day) FILTER (round(after, 6) <= 0) AS first_dry_day, count(*) AS curve_days
    FROM rerun
    GROUP BY item
)
SELECT scenario, shop_site, sku, msku,
    (SELECT {total(need)} FROM sent WHERE sent.item = source_row) AS need,
    (SELECT {total(allocated)} FROM sent WHERE sent.item = source_row) AS allocated,
    lost_units, stockout_days, coalesce({whole_units(lost_after)}, 0) AS lost_units_after,
    coalesce(dry_days, 0)::INTEGER AS stockout_days_after,
    coalesce(first_dry_day, curve_days, first_stockout_day)::INTEGER AS first_stockout_day_after,
    coalesce({whole_units(lost_anyway)}, 0) AS lost_units_if_supplied
FROM planning_items
JOIN stockout_summary USING (scenario, shop_site, sku, msku)
LEFT JOIN outcomes ON outcomes.item = source_row
