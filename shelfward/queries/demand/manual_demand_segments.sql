WITH cells AS (
    SELECT scenario, site, listing, source_row,
        unnest([1, 2, 3, 10]) AS segment,
        unnest([rate_1, rate_2, rate_3, rate_10]) AS rate,
        unnest([days_1, days_2, days_3, days_10]) AS written
    FROM listing_forecasts
    WHERE site IS NOT NULL AND listing IS NOT NULL
), first_cells AS (
    SELECT scenario, site, listing, segment,
        first(rate ORDER BY source_row) FILTER (NOT isnan(rate)) AS rate,
        regexp_split_to_array(
            first(written ORDER BY source_row) FILTER (written IS NOT NULL), '[~～-]') AS ends
    FROM cells
    GROUP BY scenario, site, listing, segment
), lengths AS (
    SELECT * EXCLUDE (ends),
        CASE len(ends)
            WHEN 1 THEN {day_count(ends[1])}
            WHEN 2 THEN {day_count(ends[2])} - {day_count(ends[1])}
        END AS days
    FROM first_cells
)
SELECT *,
    (sum(days) OVER (PARTITION BY scenario, site, listing ORDER BY segment) - days)::INTEGER
        AS first_day
FROM lengths
WHERE rate IS NOT NULL AND days >= 1
