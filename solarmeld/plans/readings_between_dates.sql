-- Newest readings from {start_date} 00:00:00 to {end_date} 23:59:59, whole days included.
SELECT device_ps_key, timestamp, point_id, value, value_text, reading_date
FROM ({newest_readings})
WHERE timestamp >= DATE '{start_date}' AND timestamp < DATE '{end_date}' + 1
