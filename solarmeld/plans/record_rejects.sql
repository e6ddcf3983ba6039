-- Device entries and records of accepted responses that cannot become readings,
-- with the first check each one fails.
WITH a AS ({accepted_records})
SELECT response_id, device_ps_key, NULL::INTEGER AS record_pos, 'not_a_list' AS reason
FROM (SELECT DISTINCT response_id, device_ps_key, is_list FROM a) WHERE NOT is_list
UNION ALL
SELECT response_id, device_ps_key, record_pos,
       CASE WHEN NOT is_object THEN 'not_an_object'
            WHEN device_ps_key = '' THEN 'missing_device_key'
            WHEN coalesce(stamp_text, '') = '' THEN 'missing_timestamp'
            WHEN timestamp IS NULL THEN 'bad_timestamp' END AS reason
FROM a
WHERE is_list AND record_pos IS NOT NULL
  AND (NOT is_object OR device_ps_key = '' OR coalesce(stamp_text, '') = '' OR timestamp IS NULL)
