-- 15-minute statistics per tenant and measurement across devices.
-- with: metric_readings
WITH r AS (
    SELECT source_key, measurement AS stream_name, value, event_time, msg_offset,
           time_bucket(INTERVAL 15 MINUTE, event_time) AS ts
    FROM metric_readings WHERE timeliness = 'on_time' AND value IS NOT NULL
), m AS (
    SELECT source_key, stream_name, ts, avg(value) AS mu FROM r GROUP BY source_key, stream_name, ts
)
SELECT r.source_key, r.stream_name, r.ts, r.ts + INTERVAL 15 MINUTE AS ts_end,
       count(*) AS count, avg(value) AS mean, sqrt(avg((value - mu) * (value - mu))) AS stddev,
       sum(value) AS sum, min(value) AS min, max(value) AS max,
       first(value ORDER BY event_time, msg_offset) AS first,
       last(value ORDER BY event_time, msg_offset) AS last
FROM r JOIN m ON r.source_key = m.source_key AND r.stream_name = m.stream_name AND r.ts = m.ts
GROUP BY r.source_key, r.stream_name, r.ts
