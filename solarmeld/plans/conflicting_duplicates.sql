-- Reading keys whose delivered rows carry two or more distinct value texts (NULL
-- counting as a value), with the newest text and the fetch span.
SELECT device_ps_key, timestamp, point_id, count(*)::INTEGER AS n_versions,
       (count(DISTINCT value_text) + max((value_text IS NULL)::INTEGER))::INTEGER AS n_values,
       first(value_text ORDER BY fetched_at DESC, response_id DESC, record_pos DESC) AS latest_value_text,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM ({record_points})
WHERE point_id IS NOT NULL
GROUP BY device_ps_key, timestamp, point_id
HAVING count(DISTINCT value_text) + max((value_text IS NULL)::INTEGER) >= 2
