WITH curves AS (
    SELECT scenario, shop_site, sku, msku, count(*) AS curve_days FROM daily_demand GROUP BY ALL
), risks AS (
    SELECT scenario, shop_site, sku, msku, count(*) FILTER (stockout) AS dry_days,
        min(day) FILTER (stockout) AS first_dry_day, {whole_units(sum(lost))} AS lost_units
    FROM daily_balances
    GROUP BY scenario, shop_site, sku, msku
), runs AS (
    SELECT scenario, shop_site, sku, msku, count(*) AS episodes,
        string_agg(concat_ws('|', start_date || '   ' || end_date, days, lost_units, start_day), '|'
            ORDER BY episode) AS episode_text
    FROM stockout_episodes
    GROUP BY scenario, shop_site, sku, msku
)
SELECT scenario, shop_site, sku, msku, dry_days IS NULL AS missing_input,
    coalesce(dry_days, 0)::INTEGER AS stockout_days,
    coalesce(first_dry_day, curve_days)::INTEGER AS first_stockout_day,
    coalesce(lost_units, 0) AS lost_units, coalesce(episodes, 0)::INTEGER AS episodes,
    coalesce(episode_text, '未发生断货') AS episode_text
FROM curves
LEFT JOIN risks USING (scenario, shop_site, sku, msku)
LEFT JOIN runs USING (scenario, shop_site, sku, msku)
