-- Readings with their one-minute window.
-- with: metric_readings
SELECT msg_offset, measurement, event_time, date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end
FROM metric_readings
