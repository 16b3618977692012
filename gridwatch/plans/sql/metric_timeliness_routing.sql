-- Late and future readings with their drift.
-- with: metric_readings
SELECT msg_offset, measurement, source_key, stream_name, event_time, drift, timeliness
FROM metric_readings WHERE timeliness <> 'on_time'
