-- Sum of device powers for every window of a tenant; a device keeps its power for an hour.
-- with: metric_readings
WITH own AS (
    SELECT source_key, stream_name, time_bucket(INTERVAL 15 MINUTE, event_time) AS start, avg(value) AS power
    FROM metric_readings
    WHERE measurement = 'ACTIVE_POWER' AND timeliness = 'on_time' AND isfinite(value)
      AND source_key <> 'NA' AND stream_name <> 'NA'
    GROUP BY ALL
), grid AS (
    SELECT source_key, unnest(generate_series(min(start), max(start), INTERVAL 15 MINUTE)) AS ts FROM own GROUP BY source_key
), latest AS (
    SELECT g.source_key, g.ts, o.stream_name, max(o.start) AS start, arg_max(o.power, o.start) AS power
    FROM grid g JOIN own o ON o.source_key = g.source_key AND o.start <= g.ts AND o.start >= g.ts - INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT g.source_key, g.ts, sum(power) AS power, count(*) FILTER (start = g.ts) AS measured_devices,
       count(*) FILTER (start < g.ts) AS carried_devices
FROM grid g LEFT JOIN latest l ON l.source_key = g.source_key AND l.ts = g.ts GROUP BY g.source_key, g.ts
