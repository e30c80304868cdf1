SELECT sheet, lookup_key, lookup_value
FROM logistics_settings
WHERE lookup_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sheet, lookup_key ORDER BY source_row) = 1
