-- Daily mean power of each inverter and the median power of its tenant's inverters in the same windows.
-- with: metric_readings
WITH own AS (
    SELECT source_key, stream_name, time_bucket(INTERVAL 15 MINUTE, event_time) AS ts, avg(value) AS power
    FROM metric_readings
    WHERE measurement = 'ACTIVE_POWER' AND timeliness IN ('on_time', 'late') AND isfinite(value)
      AND source_key <> 'NA' AND stream_name <> 'NA'
    GROUP BY ALL
), beside AS (
    SELECT *, median(power) OVER w AS middle, count(*) OVER w AS devices
    FROM own WINDOW w AS (PARTITION BY source_key, ts)
)
SELECT source_key, stream_name, CAST(ts AS DATE) AS day, count(*) AS windows, avg(power) AS mean_power,
       avg(middle) AS peer_power, CASE WHEN avg(middle) > 0 THEN avg(power) / avg(middle) END AS ratio
FROM beside WHERE devices > 1 GROUP BY source_key, stream_name, CAST(ts AS DATE)
