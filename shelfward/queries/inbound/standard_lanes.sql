WITH spelled AS (
    SELECT coalesce(a.lookup_value, {cleaned(country)}) AS country,
        coalesce(b.lookup_value, {cleaned(carrier)}) AS carrier,
        {cleaned(channel)} AS channel, {cleaned(region)} AS region,
        {day_count(leg1)} AS leg1, {day_count(leg2)} AS leg2, {day_count(leg3)} AS leg3, source_row
    FROM logistics_settings s
    LEFT JOIN setting_lookups a ON a.sheet = 'country_aliases' AND a.lookup_key = {cleaned(country)}
    LEFT JOIN setting_lookups b ON b.sheet = 'carrier_aliases' AND b.lookup_key = {cleaned(carrier)}
    WHERE s.sheet = 'lanes'
)
SELECT * FROM spelled
QUALIFY row_number() OVER (PARTITION BY country, carrier, channel, region ORDER BY source_row) = 1
