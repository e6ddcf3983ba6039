-- Wall-clock times a device reports in two or more valid records of one response,
-- and whether those records' point values differ (a missing point counts as NULL).
WITH rows AS ({record_points}), keyed AS (
    SELECT response_id, device_ps_key, timestamp, count(DISTINCT record_pos) AS n_records
    FROM rows GROUP BY response_id, device_ps_key, timestamp
    HAVING count(DISTINCT record_pos) >= 2
), per_point AS (
    SELECT r.response_id, r.device_ps_key, r.timestamp, r.point_id,
           count(DISTINCT r.value_text) AS n_texts, count(r.value_text) AS n_present, any_value(k.n_records) AS n_records
    FROM rows r JOIN keyed k USING (response_id, device_ps_key, timestamp)
    WHERE r.point_id IS NOT NULL
    GROUP BY r.response_id, r.device_ps_key, r.timestamp, r.point_id
)
SELECT k.response_id, k.device_ps_key, k.timestamp, k.n_records::INTEGER AS n_records,
       coalesce(bool_or(p.n_texts > 1 OR (p.n_texts = 1 AND p.n_present < p.n_records)), false) AS values_differ
FROM keyed k LEFT JOIN per_point p USING (response_id, device_ps_key, timestamp)
GROUP BY k.response_id, k.device_ps_key, k.timestamp, k.n_records
