WITH months AS (
    SELECT scenario, site, listing, date_trunc('month', f.month)::DATE AS first_date, monthly_units,
        day(last_day(f.month)) AS full_length,
        least(full_length, last_day(f.month) - {as_of} + 1)::INTEGER AS days
    FROM listing_forecasts f
    WHERE site IS NOT NULL AND listing IS NOT NULL AND NOT isnan(monthly_units)
        AND last_day(f.month) >= {as_of}
    QUALIFY row_number() OVER (
        PARTITION BY scenario, site, listing, first_date ORDER BY source_row) = 1
)
SELECT scenario, site, listing, first_date AS month, days,
    (sum(days) OVER (PARTITION BY scenario, site, listing ORDER BY first_date) - days)::INTEGER
        AS first_day,
    monthly_units / full_length AS daily_units
FROM months
