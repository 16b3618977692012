-- One-reading summaries of on-time readings.
-- with: metric_readings
SELECT msg_offset, source_key, stream_name, measurement, event_time AS ts, event_time AS ts_end,
       1::BIGINT AS count, value AS mean, 0.0::DOUBLE AS stddev, value AS sum, value AS min, value AS max,
       value AS first, value AS last
FROM metric_readings WHERE timeliness = 'on_time' AND value IS NOT NULL
