-- Per station: sent requests, those whose final outcome failed, the failure share,
-- and the rejected and valid records of its accepted responses.
WITH audit AS ({token_retry_audit}), request_station AS (
    SELECT run_id, request, any_value(ps_id) AS ps_id FROM minute_responses GROUP BY run_id, request
), requests AS (
    SELECT s.ps_id, count(*) AS requests, count(*) FILTER (WHERE a.outcome <> 'ok') AS failed
    FROM audit a JOIN request_station s USING (run_id, request)
    GROUP BY s.ps_id
), response_station AS (
    SELECT DISTINCT response_id, ps_id FROM minute_responses
), rejected AS (
    SELECT s.ps_id, count(*) AS record_rejects
    FROM ({record_rejects}) x JOIN response_station s USING (response_id)
    GROUP BY s.ps_id
), valid AS (
    SELECT s.ps_id, count(*) AS valid_records
    FROM ({accepted_records}) a JOIN response_station s USING (response_id)
    WHERE a.record_pos IS NOT NULL AND a.is_object AND a.device_ps_key <> ''
      AND coalesce(a.stamp_text, '') <> '' AND a.timestamp IS NOT NULL
    GROUP BY s.ps_id
)
SELECT ps_id, requests, failed, failed / requests AS fail_rate,
       coalesce(record_rejects, 0) AS record_rejects, coalesce(valid_records, 0) AS valid_records
FROM requests LEFT JOIN rejected USING (ps_id) LEFT JOIN valid USING (ps_id)
