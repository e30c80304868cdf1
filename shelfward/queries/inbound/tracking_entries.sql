SELECT left({cleaned(raw_id)}, 12) AS shipment_id, source_row,
    {cleaned(carrier)} AS carrier, {cleaned(channel)} AS channel,
    {date_in(intake_text)} AS intake_date, {date_in(departed_text)} AS departed_date,
    {date_in(port_text)} AS port_date, {date_in(delivered_text)} AS delivered_date
FROM tracking_log
WHERE shipment_id <> ''
