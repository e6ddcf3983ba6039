-- One status per distinct landed minute-data response.
WITH r AS (
    SELECT * FROM minute_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), p AS (
    SELECT *,
           CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                THEN body END AS doc
    FROM r
), c AS (
    SELECT *, CASE WHEN doc IS NOT NULL THEN json_extract_string(doc, '$.result_code') END AS code
    FROM p
)
SELECT response_id, run_id, ps_id, attempt, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       CASE WHEN error IS NOT NULL OR body IS NULL THEN 'transport_error'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN code = '1' THEN
                 CASE WHEN json_exists(doc, '$.result_data')
                           AND coalesce(json_type(doc, '$.result_data'), 'NULL') <> 'OBJECT'
                      THEN 'bad_payload' ELSE 'ok' END
            WHEN code = '30001' THEN 'token_expired'
            ELSE 'api_error' END AS status,
       code AS result_code
FROM c
