-- Runs of at least {min_samples} consecutive stored samples of a device point with
-- one equal, non-null value (a NULL or a different value ends a run).
WITH r AS (
    SELECT device_ps_key, point_id, timestamp, value,
           row_number() OVER (PARTITION BY device_ps_key, point_id ORDER BY timestamp) AS rn_all
    FROM ({stored_readings})
    WHERE point_id IS NOT NULL
), v AS (
    SELECT *, rn_all - row_number() OVER (PARTITION BY device_ps_key, point_id, value ORDER BY timestamp) AS island
    FROM r WHERE value IS NOT NULL
)
SELECT device_ps_key, point_id, min(timestamp) AS run_start, max(timestamp) AS run_end,
       count(*)::INTEGER AS n_samples, value
FROM v
GROUP BY device_ps_key, point_id, value, island
HAVING count(*) >= {min_samples}
