WITH curves AS (
    SELECT *, round(sum(demand) OVER (PARTITION BY source_row ORDER BY day), 6) AS so_far
    FROM unbounded_demand
    LEFT JOIN item_supply USING (shop_site, sku, msku)
    WHERE manual OR day < 165
), counted AS (
    SELECT scenario, shop_site, sku, msku, opening, shipped, locked,
        opening IS NULL OR count(demand) = 0 AS unknown,
        coalesce(min(day) FILTER (so_far > opening), count(*)) AS on_hand,
        coalesce(min(day) FILTER (so_far > opening + arriving AND (manual OR day < 135)),
            count(*) FILTER (manual OR day < 135)) AS with_inbound,
        coalesce(min(day) FILTER (so_far > opening + arriving + locked), count(*)) AS with_locked
    FROM curves
    GROUP BY scenario, shop_site, sku, msku, opening, shipped, locked
)
SELECT scenario, shop_site, sku, msku,
    if(unknown OR opening = 0, 0, on_hand)::INTEGER AS cover_on_hand,
    if(unknown OR (opening = 0 AND shipped = 0), 0, with_inbound)::INTEGER AS cover_fba,
    if(unknown OR (opening = 0 AND shipped = 0 AND locked = 0), 0, with_locked)::INTEGER
        AS cover_all,
    cover_all - cover_fba AS cover_local,
    if(coalesce(opening, 0) = 0, 0, round_even(opening / nullif(cover_on_hand, 0) * 100, 0) / 100)
        AS implied_rate
FROM counted
