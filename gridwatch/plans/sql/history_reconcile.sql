-- Per tenant and end day, windows of the log against stored windows.
-- with: metric_readings
WITH log AS (
    SELECT DISTINCT source_key, stream_name, time_bucket(INTERVAL 15 MINUTE, event_time) AS ts
    FROM metric_readings WHERE timeliness IN ('on_time', 'late') AND value IS NOT NULL
), kept AS (
    SELECT source_key, stream_name, timezone('UTC', ts) AS ts, count(*) AS n FROM stats_history WHERE count > 0 GROUP BY ALL
)
SELECT coalesce(l.source_key, k.source_key) AS source_key,
       strftime(coalesce(l.ts, k.ts) + INTERVAL 15 MINUTE, '%Y%m%d') AS day,
       count(l.ts) AS log_windows, count(k.ts) AS stored_windows, count(*) FILTER (k.ts IS NULL) AS missing,
       count(*) FILTER (l.ts IS NULL) AS unsupported, coalesce(sum(k.n - 1), 0) AS extra_rows
FROM log l FULL JOIN kept k ON l.source_key = k.source_key AND l.stream_name = k.stream_name AND l.ts = k.ts
GROUP BY 1, 2
