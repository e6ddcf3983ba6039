-- Per fetch run: long reading rows, those fetched more than {late_days} days after
-- the wall-clock time they describe (fetch time read as UTC wall clock), and the
-- largest lag in hours.
WITH runs AS (SELECT DISTINCT response_id, run_id FROM minute_responses), lags AS (
    SELECT runs.run_id, (epoch_us(p.fetched_at) - epoch_us(p.timestamp)) / 3600000000.0 AS lag_hours
    FROM ({record_points}) p JOIN runs USING (response_id)
)
SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE lag_hours > 24 * {late_days}) AS late_rows,
       max(lag_hours) AS max_lag_hours
FROM lags
GROUP BY run_id
