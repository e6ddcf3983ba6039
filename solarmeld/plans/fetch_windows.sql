-- Day range of every accepted fetch run: a fetch_historical run's typed dates when
-- both are real dates in order, a fetch_yesterday run's UTC day before it started.
WITH hist AS (
    SELECT run_id,
           regexp_extract(start_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', ['y', 'm', 'd']) AS s,
           regexp_extract(end_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', ['y', 'm', 'd']) AS e
    FROM harvest_runs WHERE action = 'fetch_historical'
), hist_days AS (
    SELECT run_id,
           CASE WHEN s.y <> '' AND s.m::INT BETWEEN 1 AND 12 AND s.d::INT >= 1
                     AND s.d::INT <= day(last_day(make_date(s.y::INT, s.m::INT, 1)))
                THEN make_date(s.y::INT, s.m::INT, s.d::INT) END AS start_day,
           CASE WHEN e.y <> '' AND e.m::INT BETWEEN 1 AND 12 AND e.d::INT >= 1
                     AND e.d::INT <= day(last_day(make_date(e.y::INT, e.m::INT, 1)))
                THEN make_date(e.y::INT, e.m::INT, e.d::INT) END AS end_day
    FROM hist
)
SELECT run_id, 'fetch_historical' AS action, start_day, end_day FROM hist_days WHERE start_day <= end_day
UNION ALL
SELECT run_id, action, (started_at AT TIME ZONE 'UTC')::DATE - 1, (started_at AT TIME ZONE 'UTC')::DATE - 1
FROM harvest_runs WHERE action = 'fetch_yesterday'
