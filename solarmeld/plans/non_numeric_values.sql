-- Point value texts that are not plain numbers, counted by point and exact text.
SELECT point_id, value_text, count(*) AS n
FROM ({point_values})
WHERE NOT is_numeric
GROUP BY point_id, value_text
