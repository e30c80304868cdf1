SELECT e.* REPLACE (coalesce(lookup_value, carrier) AS carrier),
    (departed_date - intake_date)::INTEGER AS leg1,
    (port_date - departed_date)::INTEGER AS leg2,
    (delivered_date - port_date)::INTEGER AS leg3
FROM tracking_entries e
LEFT JOIN setting_lookups ON sheet = 'carrier_aliases' AND lookup_key = carrier
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY source_row) = 1
