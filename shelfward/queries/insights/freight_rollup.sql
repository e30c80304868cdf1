SELECT scenario, level, if(level = 'all', '', site) AS site,
    if(level = 'owner', coalesce(owner, ''), '') AS owner,
    count(*) AS item_count, count(*) FILTER (borrow) AS borrow_count,
    {total(express)} AS express, {total(air)} AS air, {total(sea)} AS sea,
    {total(shortfall_express + shortfall_air + shortfall_sea)} AS shortfall,
    {total(lost_units)} AS lost_units
FROM (SELECT *, unnest(['owner', 'site', 'all']) AS level FROM replenishment_plan)
WHERE replenish = '是'
GROUP BY 1, 2, 3, 4
