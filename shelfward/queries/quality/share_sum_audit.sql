SELECT scenario, site, listing, count(*) AS item_count,
    count(*) - count(style_share * sku_share) AS null_shares,
    round(coalesce(sum(style_share * sku_share), 0), 6) AS share_total
FROM planning_items
GROUP BY scenario, site, listing
HAVING share_total < 0.98 OR share_total > 1.02 OR null_shares > 0
