-- The time stamp of every object record of accepted responses, parsed to wall-clock time.
SELECT response_id, device_ps_key, record_pos, stamp_text, timestamp
FROM ({accepted_records})
WHERE is_object
