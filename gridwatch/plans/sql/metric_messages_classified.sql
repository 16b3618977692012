-- Accepted metric messages with key, event time, drift and class (one row per message).
WITH src AS (
    SELECT msg_offset, arrived_at,
           regexp_replace(payload, '([:\[,]\s*)(-?Infinity|NaN)(\s*[,}\]])', '\1"\2"\3', 'g') AS doc
    FROM metric_messages
), msgs AS (
    SELECT msg_offset, arrived_at, doc, doc ->> 'timestamp' AS ts_text,
           date_trunc('second', timezone('UTC', arrived_at)) AS now_ts
    FROM src WHERE doc IS NOT NULL AND json_valid(doc) AND json_type(doc) = 'OBJECT'
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(ts_text, '\d{2}/\d{2}/\d{2}-\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(substr(ts_text, 1, 6) || '20' || substr(ts_text, 7), '%d/%m/%Y-%H:%M:%S')
              END AS parsed
    FROM msgs
)
SELECT msg_offset, ts_text AS timestamp, timezone('UTC', arrived_at) AS arrived_at, now_ts AS now,
       coalesce(doc ->> 'tags' ->> 'tenant_id', 'NA') AS source_key,
       coalesce(doc ->> 'tags' ->> 'device_id', 'NA') AS stream_name,
       coalesce(parsed, now_ts) AS event_time, parsed IS NULL AS time_defaulted,
       CAST(epoch(now_ts) - epoch(coalesce(parsed, now_ts)) AS BIGINT) AS drift,
       CASE WHEN epoch(now_ts) - epoch(coalesce(parsed, now_ts)) > 86400 THEN 'late'
            WHEN epoch(now_ts) - epoch(coalesce(parsed, now_ts)) < -86400 THEN 'future'
            ELSE 'on_time' END AS timeliness
FROM timed
