-- Rises of each counter, spread over the time between its readings, by day.
-- with: metric_readings
WITH one AS (
    SELECT source_key, stream_name, measurement, event_time, arg_max(value, msg_offset) AS value FROM metric_readings
    WHERE measurement IN ('Wh_DELIVERED', 'Wh_RECEIVED', 'TOTAL_YIELD') AND timeliness IN ('on_time', 'late')
      AND isfinite(value) AND source_key <> 'NA' AND stream_name <> 'NA'
    GROUP BY ALL
), steps AS (
    SELECT *, lag(event_time) OVER w AS since, value - lag(value) OVER w AS rise FROM one
    WINDOW w AS (PARTITION BY source_key, stream_name, measurement ORDER BY event_time)
), cut AS (
    SELECT *, unnest(generate_series(date_trunc('day', coalesce(since, event_time))::TIMESTAMP,
                                     date_trunc('day', event_time)::TIMESTAMP, INTERVAL 1 DAY)) AS midnight
    FROM steps
)
SELECT source_key, stream_name, measurement, CAST(midnight AS DATE) AS day,
       sum(CASE WHEN rise > 0 THEN rise * (epoch_us(least(event_time::TIMESTAMP, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(since::TIMESTAMP, midnight)))
                                   / (epoch_us(event_time) - epoch_us(since)) ELSE 0 END) AS energy,
       count(*) FILTER (CAST(event_time AS DATE) = CAST(midnight AS DATE)) AS readings,
       count(*) FILTER (CAST(event_time AS DATE) = CAST(midnight AS DATE) AND rise < 0) AS resets
FROM cut GROUP BY ALL
