-- Per device and day of the stored readings: present five-minute slots out of 288
-- and distinct points reported.
SELECT device_ps_key, reading_date,
       count(DISTINCT time_bucket(INTERVAL 5 MINUTE, timestamp))::INTEGER AS present_slots,
       count(DISTINCT time_bucket(INTERVAL 5 MINUTE, timestamp)) / 288.0 AS completeness,
       count(DISTINCT point_id)::INTEGER AS points
FROM ({stored_readings})
GROUP BY device_ps_key, reading_date
