-- One catalog class per API type code: the smallest priority wins.
SELECT device_type, device_class
FROM point_catalog
WHERE device_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_type ORDER BY priority, device_class) = 1
