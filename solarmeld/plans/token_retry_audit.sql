-- Attempts, token expiry, retry and final outcome of every sent request.
WITH r AS (
    SELECT * FROM minute_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), p AS (
    SELECT *,
           CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                THEN body END AS doc
    FROM r
), s AS (
    SELECT run_id, request, response_id, attempt, fetched_at,
           CASE WHEN error IS NOT NULL OR body IS NULL THEN 'transport_error'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN json_extract_string(doc, '$.result_code') = '1' THEN
                     CASE WHEN json_exists(doc, '$.result_data')
                               AND coalesce(json_type(doc, '$.result_data'), 'NULL') <> 'OBJECT'
                          THEN 'bad_payload' ELSE 'ok' END
                WHEN json_extract_string(doc, '$.result_code') = '30001' THEN 'token_expired'
                ELSE 'api_error' END AS status
    FROM p
), o AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, request
                                 ORDER BY attempt DESC, fetched_at DESC, response_id DESC) AS rn
    FROM s
)
SELECT run_id, request,
       count(*)::INTEGER AS attempts,
       bool_or(status = 'token_expired') AS expired,
       count(*) > 1 AS retried,
       max(CASE WHEN rn = 1 THEN status END) AS outcome
FROM o
GROUP BY run_id, request
