-- Ordered point list of every catalog class: spec order, then range order.
WITH ids AS ({point_ids})
SELECT c.device_class,
       coalesce(list(i.point_id ORDER BY i.spec_pos, i.point_pos)
                FILTER (WHERE i.spec_pos IS NOT NULL), []::VARCHAR[]) AS points,
       count(i.spec_pos)::INTEGER AS n_points
FROM point_catalog c LEFT JOIN ids i USING (device_class)
GROUP BY c.device_class
