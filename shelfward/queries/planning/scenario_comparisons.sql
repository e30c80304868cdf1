WITH figures AS (
    SELECT scenario, shop_site, msku, sku, site, owner, listing, replenish, borrow, cover_on_hand,
        cover_fba, implied_rate, first_stockout_day, express, air, sea,
        shippable_express, shippable_air, shippable_sea,
        shortfall_express, shortfall_air, shortfall_sea
    FROM replenishment_plan
    QUALIFY row_number() OVER (PARTITION BY scenario, shop_site, msku ORDER BY source_row) = 1
), bases AS (
    SELECT unnest(['last15', 'last30', 'last60']) AS other_scenario, * EXCLUDE (scenario)
    FROM figures
    WHERE scenario = 'base'
), alternatives AS (
    SELECT scenario AS other_scenario, shop_site, msku,
        COLUMNS(* EXCLUDE (scenario, shop_site, msku, sku, site, owner, listing)) AS '\0_other'
    FROM figures
), uncredited AS (
    SELECT shop_site, msku, {total(variance)} AS variance
    FROM receiving_summary
    WHERE NOT credited
    GROUP BY shop_site, msku
)
SELECT * EXCLUDE (variance), cover_on_hand - cover_on_hand_other AS cover_gap,
    CASE WHEN implied_rate = 0 OR implied_rate IS NULL OR implied_rate_other IS NULL THEN 0
        ELSE round_even(implied_rate / nullif(implied_rate_other, 0) * 100, 0) / 100
    END AS rate_ratio,
    coalesce(variance, 0) AS uncredited_variance
FROM bases
LEFT JOIN alternatives USING (other_scenario, shop_site, msku)
LEFT JOIN uncredited USING (shop_site, msku)
