-- Newest readings on a {minutes}-minute grid from midnight: the last sample of each
-- point in each bucket (by time, then version), even when its value is NULL.
SELECT device_ps_key, point_id, time_bucket(INTERVAL {minutes} MINUTE, timestamp) AS bucket_start,
       first(value ORDER BY timestamp DESC, fetched_at DESC, response_id DESC, record_pos DESC) AS value,
       first(value_text ORDER BY timestamp DESC, fetched_at DESC, response_id DESC, record_pos DESC) AS value_text,
       count(*)::INTEGER AS n_samples
FROM ({newest_readings})
WHERE point_id IS NOT NULL
GROUP BY device_ps_key, point_id, bucket_start
