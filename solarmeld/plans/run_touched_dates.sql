-- Reading dates each accepted fetch run's in-range long rows fall on, with the row count.
WITH windows AS ({fetch_windows}), runs AS (
    SELECT DISTINCT m.response_id, w.run_id, w.start_day, w.end_day
    FROM minute_responses m JOIN windows w USING (run_id)
)
SELECT runs.run_id, p.reading_date, count(*) AS rows
FROM ({record_points}) p JOIN runs USING (response_id)
WHERE p.reading_date BETWEEN runs.start_day AND runs.end_day
GROUP BY runs.run_id, p.reading_date
