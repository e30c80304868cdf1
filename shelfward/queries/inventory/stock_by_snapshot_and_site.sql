SELECT snapshot_date, site, count(*) AS row_count,
    count(*) FILTER (fba_available <= 0) AS empty_count,
    {total(fba_available)} AS fba_available, {total(sent)} AS sent, {total(long_term)} AS long_term
FROM fba_stock_normalized
GROUP BY snapshot_date, site
