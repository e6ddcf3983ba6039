-- Per device, point and day of the stored readings: samples, numeric samples,
-- minimum, maximum, mean and the value at the latest timestamp.
SELECT device_ps_key, point_id, reading_date,
       count(*)::INTEGER AS samples, count(value)::INTEGER AS numeric,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
       first(value ORDER BY timestamp DESC) AS last_value
FROM ({stored_readings})
WHERE point_id IS NOT NULL
GROUP BY device_ps_key, point_id, reading_date
