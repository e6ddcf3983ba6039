-- Maximal runs of consecutive present five-minute slots of each device in the
-- stored readings, across midnight.
WITH slots AS (
    SELECT DISTINCT device_ps_key, time_bucket(INTERVAL 5 MINUTE, timestamp) AS slot
    FROM ({stored_readings})
), islands AS (
    SELECT *, epoch(slot) // 300 - row_number() OVER (PARTITION BY device_ps_key ORDER BY slot) AS island
    FROM slots
)
SELECT device_ps_key, min(slot) AS period_start, max(slot) AS period_end, count(*)::INTEGER AS n_slots
FROM islands
GROUP BY device_ps_key, island
