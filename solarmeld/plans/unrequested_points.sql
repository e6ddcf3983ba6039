-- Point fields returned outside the point list of the response's request.
WITH asked AS (
    SELECT DISTINCT response_id,
           CASE WHEN json_valid(request) THEN string_split(json_extract_string(request, '$.points'), ',') END AS points
    FROM minute_responses
)
SELECT p.point_id, count(*) AS n_rows, count(DISTINCT p.device_ps_key) AS n_devices,
       min(p.fetched_at) AS first_fetched
FROM ({record_points}) p JOIN asked USING (response_id)
WHERE p.point_id IS NOT NULL AND NOT coalesce(list_contains(asked.points, p.point_id), false)
GROUP BY p.point_id
