SELECT shipment_id, bool_or(answer = '否') AS held,
    first(new_date ORDER BY source_row) FILTER (answer = '是' AND new_date IS NOT NULL)
        AS override_eta
FROM inspection_entries
WHERE shipment_id IS NOT NULL AND answer IN ('是', '否')
GROUP BY shipment_id
