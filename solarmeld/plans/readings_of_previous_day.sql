-- Newest readings of the UTC calendar day before the instant {as_of}.
SELECT device_ps_key, timestamp, point_id, value, value_text, reading_date
FROM ({newest_readings})
WHERE reading_date = (TIMESTAMPTZ '{as_of}' AT TIME ZONE 'UTC')::DATE - 1
