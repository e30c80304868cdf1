WITH dry_days AS (
    SELECT *,
        day - row_number() OVER (PARTITION BY scenario, shop_site, sku, msku ORDER BY day) AS run
    FROM daily_balances
    WHERE stockout
)
SELECT scenario, shop_site, sku, msku,
    (row_number() OVER (PARTITION BY scenario, shop_site, sku, msku ORDER BY run))::INTEGER
        AS episode,
    min(day) AS start_day, count(*)::INTEGER AS days,
    {as_of} + min(day) AS start_date, {as_of} + max(day) AS end_date,
    {whole_units(sum(lost))} AS lost_units
FROM dry_days
GROUP BY scenario, shop_site, sku, msku, run
