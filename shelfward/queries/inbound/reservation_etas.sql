WITH reserved AS (
    SELECT transfer_id, {shop_site(to_warehouse)} AS shop_site,
        {cleaned(shipment_id)} AS shipment_id, method,
        {cleaned(regexp_extract(to_warehouse, ':([^:]?[^:]?)[^:]*$', 1))} AS country,
        {cleaned(method)} AS channel, {date_in(planned_ship_text)} AS ship_date,
        coalesce({as_of} - ship_date, 0)::INTEGER AS age_days, age_days > 15 AS stale
    FROM transfer_headers
    WHERE approval = '审核通过' AND dispatch_status = '未出库' AND contains(to_warehouse, 'FBA')
), spelled AS (
    SELECT r.* REPLACE (coalesce(lookup_value, country) AS country)
    FROM reserved r
    LEFT JOIN setting_lookups ON sheet = 'country_aliases' AND lookup_key = country
)
SELECT s.*, leg1, leg2, leg3, ship_date + leg1 + leg2 + leg3 AS eta
FROM spelled s
LEFT JOIN standard_lanes l
    ON l.country = s.country AND l.channel = s.channel AND l.carrier = '' AND l.region = ''
