-- Readings with their 15-minute window.
-- with: metric_readings
SELECT msg_offset, measurement, event_time, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS window_end
FROM metric_readings
