-- 7-day batches of every accepted fetch run's day range.
WITH windows AS ({fetch_windows}), batches AS (
    SELECT run_id, end_day, unnest(generate_series(start_day, end_day, INTERVAL 7 DAY))::DATE AS batch_start
    FROM windows
)
SELECT run_id, batch_start, least(batch_start + 6, end_day) AS batch_end,
       (least(batch_start + 6, end_day) - batch_start + 1)::INTEGER AS n_days
FROM batches
