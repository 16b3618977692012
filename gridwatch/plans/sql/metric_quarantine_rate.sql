-- Accepted, empty and malformed log records per partition and arrival hour.
-- with: metric_ingest_rejects
SELECT m.topic_part, date_trunc('hour', timezone('UTC', m.arrived_at)) AS hour, count(*) AS records,
       count(*) FILTER (WHERE r.reason IS NULL) AS accepted,
       count(*) FILTER (WHERE r.reason = 'empty') AS empty,
       count(*) FILTER (WHERE r.reason = 'malformed') AS malformed
FROM metric_messages m LEFT JOIN metric_ingest_rejects r ON m.msg_offset = r.msg_offset
GROUP BY ALL
