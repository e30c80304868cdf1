WITH RECURSIVE variants AS MATERIALIZED (
    SELECT *, unnest([0, 7, 14, 30]) AS delay_days FROM planning_items
), flows AS MATERIALIZED (
    SELECT d.source_row, delay_days, d.day, coalesce(a.qty, 0) AS arrivals, demand, opening
    FROM unbounded_demand d
    JOIN item_supply USING (shop_site, sku, msku)
    JOIN (SELECT source_row, delay_days FROM variants) USING (source_row)
    LEFT JOIN arrival_schedule a ON a.shop_site = d.shop_site AND a.sku = d.sku AND a.msku = d.msku
        AND a.day = d.day - delay_days AND a.day >= 0
    WHERE (manual OR d.day < horizon) AND demand IS NOT NULL AND opening IS NOT NULL
), walk AS (
    SELECT source_row, delay_days, day, opening + arrivals - demand AS balance
    FROM flows
    WHERE day = 0
    UNION ALL
    SELECT f.source_row, f.delay_days, f.day, greatest(w.balance, 0) + f.arrivals - f.demand
    FROM walk w
    JOIN flows f
        ON f.source_row = w.source_row AND f.delay_days = w.delay_days AND f.day = w.day + 1
), risks AS (
    SELECT source_row, delay_days, count(*) FILTER (round(balance, 6) <= 0) AS dry_days,
        {whole_units(sum(greatest(-balance, 0)))} AS lost_units
    FROM walk
    GROUP BY source_row, delay_days
)
SELECT scenario, site, delay_days, count(*) AS item_count,
    count(*) FILTER (dry_days > 0) AS items_out,
    {total(dry_days)} AS stockout_days, {total(lost_units)} AS lost_units
FROM variants
LEFT JOIN risks USING (source_row, delay_days)
GROUP BY scenario, site, delay_days
