-- The newest version of every reading key over all reading rows: greatest
-- (fetched_at, response_id, record_pos) wins, NULL point ids forming one key.
SELECT * FROM ({record_points})
QUALIFY row_number() OVER (PARTITION BY device_ps_key, timestamp, point_id
                           ORDER BY fetched_at DESC, response_id DESC, record_pos DESC) = 1
