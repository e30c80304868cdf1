WITH sheets AS (
    SELECT '预估' AS sheet, * EXCLUDE (episode_text) FROM main_report
    UNION ALL BY NAME
    SELECT replace(other_scenario, 'last', '预估VS') AS sheet, 'base' AS scenario, *
    FROM scenario_comparisons
)
SELECT sheet, shop_site, msku, sku, replenish, if(borrow, '是', '否') AS borrow, replenish_other,
    CASE WHEN borrow_other THEN '是' WHEN NOT borrow_other THEN '否' END AS borrow_other,
    cover_on_hand, cover_on_hand_other, cover_gap, rate_ratio, uncredited_variance, held_qty,
    express, air, sea, express_other, air_other, sea_other,
    string_split(episode_text, '|')[1] AS stockout_dates_1,
    string_split(episode_text, '|')[5] AS stockout_dates_2,
    string_split(episode_text, '|')[9] AS stockout_dates_3
FROM sheets
JOIN stockout_summary USING (scenario, shop_site, sku, msku)
