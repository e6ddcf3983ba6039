-- Long reading rows of every valid record of accepted responses: one row per
-- point field (a record without point fields keeps one row with NULL point).
WITH a AS ({accepted_records}), valid AS (
    SELECT * FROM a
    WHERE is_object AND device_ps_key <> '' AND coalesce(stamp_text, '') <> '' AND timestamp IS NOT NULL
), fields AS (
    SELECT *, list_filter(map_entries(json_transform(record, '"MAP(VARCHAR, JSON)"')),
                          lambda f: lower(f.key) <> 'time_stamp' AND f.key NOT IN ('timestamp', 'device_ps_key')) AS pts
    FROM valid
), long AS (
    SELECT *, unnest(CASE WHEN len(pts) = 0 THEN [NULL] ELSE pts END) AS pt FROM fields
), texts AS (
    SELECT *, pt.key AS point_id,
           CASE json_type(pt.value) WHEN 'VARCHAR' THEN json_extract_string(pt.value, '$')
                                    WHEN 'NULL' THEN NULL
                                    ELSE pt.value::VARCHAR END AS value_text
    FROM long
)
SELECT device_ps_key, timestamp, point_id,
       CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(value_text AS DOUBLE) END AS value,
       value_text, timestamp::DATE AS reading_date, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       response_id, record_pos
FROM texts
