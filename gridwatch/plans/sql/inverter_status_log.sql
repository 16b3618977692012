-- Runs of equal status per device, by event time.
-- with: metric_readings
WITH one AS (
    SELECT source_key, stream_name, event_time, arg_max(value, msg_offset) + 0.0 AS status FROM metric_readings
    WHERE measurement = 'SOLAR_STATUS' AND timeliness IN ('on_time', 'late') AND isfinite(value)
      AND source_key <> 'NA' AND stream_name <> 'NA'
    GROUP BY ALL
), marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER w AS starts FROM one
    WINDOW w AS (PARTITION BY source_key, stream_name ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY source_key, stream_name ORDER BY event_time) AS run FROM marked
), periods AS (
    SELECT source_key, stream_name, run, min(event_time) AS started, any_value(status) AS status,
           max(event_time) AS last_seen, count(*) AS readings
    FROM numbered GROUP BY source_key, stream_name, run
)
SELECT source_key, stream_name, started, status, last_seen,
       lead(started) OVER (PARTITION BY source_key, stream_name ORDER BY started) AS ended, readings
FROM periods
