-- Device keys an accepted response returned without being asked for, and keys
-- its request asked for that the response did not return.
WITH r AS (
    SELECT * FROM minute_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), accepted AS (
    SELECT response_id, json_keys(body, '$.result_data') AS got,
           coalesce(CASE WHEN json_valid(request)
                         THEN json_transform(json_extract(request, '$.ps_key_list'), '["VARCHAR"]') END,
                    []::VARCHAR[]) AS asked
    FROM r
    WHERE error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_extract_string(body, '$.result_code') = '1'
      AND json_type(body, '$.result_data') = 'OBJECT'
)
SELECT DISTINCT response_id, unnest(list_filter(got, lambda k: NOT list_contains(asked, k))) AS device_ps_key,
       'unrequested' AS kind
FROM accepted
UNION ALL
SELECT DISTINCT response_id, unnest(list_filter(asked, lambda k: NOT list_contains(got, k))) AS device_ps_key,
       'not_returned' AS kind
FROM accepted
