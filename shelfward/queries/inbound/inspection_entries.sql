SELECT *, nullif(regexp_extract(raw_id, 'FBA[0-9A-Z]+'), '') AS shipment_id,
    {stripped("include")} AS answer, {date_in(override_text)} AS new_date
FROM inspections
