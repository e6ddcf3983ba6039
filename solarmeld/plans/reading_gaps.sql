-- Runs of absent five-minute slots between two present slots of a device's day
-- in the stored readings.
WITH slots AS (
    SELECT DISTINCT device_ps_key, reading_date, time_bucket(INTERVAL 5 MINUTE, timestamp) AS slot
    FROM ({stored_readings})
), nexts AS (
    SELECT *, lead(slot) OVER (PARTITION BY device_ps_key, reading_date ORDER BY slot) AS next_slot
    FROM slots
)
SELECT device_ps_key, reading_date, slot + INTERVAL 5 MINUTE AS gap_start,
       next_slot - INTERVAL 5 MINUTE AS gap_end,
       ((epoch(next_slot) - epoch(slot)) // 300 - 1)::INTEGER AS n_slots
FROM nexts
WHERE next_slot > slot + INTERVAL 5 MINUTE
