WITH orders_listed AS (
    SELECT order_id, status, destination, pickup_text, arrived_text,
        coalesce(a.lookup_value, {cleaned(h.country)}) AS country,
        coalesce(b.lookup_value, {cleaned(h.carrier)}) AS carrier, {cleaned(h.method)} AS method,
        string_split(coalesce(shipment_ids, ''), ',') AS ids,
        string_split(coalesce(centres, ''), ',') AS places
    FROM shipment_headers h
    LEFT JOIN setting_lookups a
        ON a.sheet = 'country_aliases' AND a.lookup_key = {cleaned(h.country)}
    LEFT JOIN setting_lookups b
        ON b.sheet = 'carrier_aliases' AND b.lookup_key = {cleaned(h.carrier)}
), pieces AS (
    SELECT *, {cleaned(ids[i])} AS shipment_id, {cleaned(places[i])} AS centre
    FROM (SELECT *, generate_subscripts(ids, 1) AS i FROM orders_listed)
    WHERE len(ids) = len(places)
)
SELECT order_id, shipment_id, centre, country,
    CASE WHEN country = 'US' THEN lookup_value ELSE '非美国' END AS region, carrier, method, status,
    (status IN ('已出运', '入库中', '提货中') AND contains(destination, 'FBA')) IS TRUE AS active,
    {date_in(pickup_text)} AS pickup_date, {date_in(arrived_text)} AS arrived_date
FROM pieces
LEFT JOIN setting_lookups ON sheet = 'regions' AND lookup_key = centre
QUALIFY row_number() OVER (PARTITION BY order_id, shipment_id ORDER BY i) = 1
