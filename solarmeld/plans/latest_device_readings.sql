-- Each device's latest stored reading time, with the points and numeric points reported then.
WITH r AS ({stored_readings}), last AS (
    SELECT device_ps_key, max(timestamp) AS last_ts FROM r GROUP BY device_ps_key
)
SELECT device_ps_key, last_ts,
       count(DISTINCT r.point_id)::INTEGER AS n_points,
       count(DISTINCT r.point_id) FILTER (WHERE r.value IS NOT NULL)::INTEGER AS n_numeric
FROM last JOIN r USING (device_ps_key)
WHERE r.timestamp = last.last_ts
GROUP BY device_ps_key, last_ts
