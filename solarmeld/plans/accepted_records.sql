-- Device entries and record elements of accepted minute-data responses, each
-- response once, with the record checks: is the entry a list, is the element
-- an object, its time_stamp text and the wall-clock time it gives.
WITH r AS (
    SELECT * FROM minute_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), accepted AS (
    SELECT response_id, run_id, fetched_at, json_extract(body, '$.result_data') AS result_data
    FROM r
    WHERE error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_extract_string(body, '$.result_code') = '1'
      AND json_type(body, '$.result_data') = 'OBJECT'
), entries AS (
    SELECT response_id, run_id, fetched_at, e.key AS device_ps_key, e.value AS entry,
           json_transform(e.value, '["JSON"]') AS elements
    FROM (SELECT *, unnest(map_entries(json_transform(result_data, '"MAP(VARCHAR, JSON)"'))) AS e
          FROM accepted)
), elements AS (
    SELECT response_id, run_id, fetched_at, device_ps_key,
           unnest(generate_series(0, len(elements) - 1))::INTEGER AS record_pos,
           unnest(elements) AS record
    FROM entries WHERE elements IS NOT NULL
), stamped AS (
    SELECT *, json_type(record) = 'OBJECT' AS is_object,
           CASE WHEN json_type(record) = 'OBJECT' THEN json_extract_string(record, '$.time_stamp') END AS stamp_text
    FROM elements
), parts AS (
    SELECT *,
           CASE WHEN regexp_full_match(stamp_text, '[0-9]{14}') THEN
               [substr(stamp_text, 1, 4)::INT, substr(stamp_text, 5, 2)::INT, substr(stamp_text, 7, 2)::INT,
                substr(stamp_text, 9, 2)::INT, substr(stamp_text, 11, 2)::INT, substr(stamp_text, 13, 2)::INT]
           END AS f
    FROM stamped
)
SELECT response_id, run_id, fetched_at, device_ps_key, entry, elements IS NOT NULL AS is_list,
       record_pos, record, is_object, stamp_text,
       CASE WHEN f[1] >= 1 AND f[2] BETWEEN 1 AND 12 AND f[3] >= 1
                 AND f[3] <= day(last_day(make_date(f[1], f[2], 1)))
                 AND f[4] <= 23 AND f[5] <= 59 AND f[6] <= 59
            THEN make_timestamp(f[1], f[2], f[3], f[4], f[5], f[6]::DOUBLE) END AS timestamp
FROM entries LEFT JOIN parts USING (response_id, run_id, fetched_at, device_ps_key)
