-- Each power reading with the latest irradiation of its tenant at or before its event time.
-- with: metric_readings
WITH known AS (
    SELECT * FROM metric_readings WHERE timeliness IN ('on_time', 'late') AND isfinite(value)
), sun AS (
    SELECT source_key, event_time, max_by(value, msg_offset) AS value
    FROM known WHERE measurement = 'IRRADIATION' AND source_key <> 'NA' GROUP BY source_key, event_time
)
SELECT p.msg_offset, p.source_key, p.stream_name, p.event_time, p.value AS power, s.value AS irradiation,
       CAST(epoch(p.event_time) - epoch(s.event_time) AS BIGINT) AS irradiation_age
FROM (SELECT * FROM known WHERE measurement = 'ACTIVE_POWER') p
ASOF LEFT JOIN sun s ON p.source_key = s.source_key AND p.event_time >= s.event_time
