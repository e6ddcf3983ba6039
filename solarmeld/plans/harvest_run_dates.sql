-- Date-argument check of every fetch_historical run.
WITH parts AS (
    SELECT run_id,
           regexp_extract(start_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', ['y', 'm', 'd']) AS s,
           regexp_extract(end_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', ['y', 'm', 'd']) AS e
    FROM harvest_runs
    WHERE action = 'fetch_historical'
), days AS (
    SELECT run_id,
           CASE WHEN s.y <> '' AND s.m::INT BETWEEN 1 AND 12 AND s.d::INT >= 1
                     AND s.d::INT <= day(last_day(make_date(s.y::INT, s.m::INT, 1)))
                THEN make_date(s.y::INT, s.m::INT, s.d::INT) END AS start_day,
           CASE WHEN e.y <> '' AND e.m::INT BETWEEN 1 AND 12 AND e.d::INT >= 1
                     AND e.d::INT <= day(last_day(make_date(e.y::INT, e.m::INT, 1)))
                THEN make_date(e.y::INT, e.m::INT, e.d::INT) END AS end_day
    FROM parts
)
SELECT run_id,
       start_day IS NOT NULL AND end_day IS NOT NULL AND start_day <= end_day AS valid,
       CASE WHEN start_day IS NULL OR end_day IS NULL THEN 'bad_format'
            WHEN start_day > end_day THEN 'reversed' END AS reason,
       start_day, end_day
FROM days
