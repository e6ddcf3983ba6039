-- Each class's ordered point list cut into chunks of at most {max_points} points.
WITH ids AS ({point_ids}), ordered AS (
    SELECT device_class, point_id,
           row_number() OVER (PARTITION BY device_class ORDER BY spec_pos, point_pos) AS n
    FROM ids
)
SELECT device_class, ((n - 1) // {max_points})::INTEGER AS point_chunk,
       list(point_id ORDER BY n) AS chunk_points,
       count(*)::INTEGER AS n_points,
       string_agg(point_id, ',' ORDER BY n) AS points_csv
FROM ordered
GROUP BY device_class, point_chunk
