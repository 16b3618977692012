-- Readings of the metric log: one row per field of each JSON-object payload,
-- with series key, event time (arrival second as fallback), drift and class.
WITH src AS (
    SELECT msg_offset, arrived_at,
           regexp_replace(payload, '([:\[,]\s*)(-?Infinity|NaN)(\s*[,}\]])', '\1"\2"\3', 'g') AS doc
    FROM metric_messages
), msgs AS (
    SELECT msg_offset, arrived_at, doc,
           doc ->> 'timestamp' AS ts_text,
           date_trunc('second', timezone('UTC', arrived_at)) AS now_ts
    FROM src
    WHERE doc IS NOT NULL AND json_valid(doc) AND json_type(doc) = 'OBJECT'
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '\d{2}/\d{2}/\d{2}-\d{2}:\d{2}:\d{2}')
                THEN try_strptime(substr(ts_text, 1, 6) || '20' || substr(ts_text, 7), '%d/%m/%Y-%H:%M:%S')
           END AS parsed
    FROM msgs
), fields AS (
    SELECT t.*, e.key AS measurement, e.value AS raw
    FROM timed t, unnest(map_entries(CAST(json_extract(t.doc, '$.fields') AS MAP(VARCHAR, JSON)))) AS u(e)
    WHERE json_type(json_extract(t.doc, '$.fields')) = 'OBJECT'
)
SELECT msg_offset,
       coalesce(doc ->> 'tags' ->> 'tenant_id', 'NA') AS source_key,
       coalesce(doc ->> 'tags' ->> 'device_id', 'NA') AS stream_name,
       measurement,
       CASE WHEN json_type(raw) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(raw::VARCHAR AS DOUBLE)
            WHEN json_type(raw) = 'VARCHAR'
                 AND (regexp_full_match(raw ->> '$', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      OR (raw ->> '$') IN ('NaN', 'Infinity', '-Infinity'))
                THEN CAST(raw ->> '$' AS DOUBLE)
       END AS value,
       coalesce(parsed, now_ts) AS event_time,
       parsed IS NULL AS time_defaulted,
       timezone('UTC', arrived_at) AS arrived_at,
       CAST(epoch(now_ts) - epoch(coalesce(parsed, now_ts)) AS BIGINT) AS drift,
       CASE WHEN epoch(now_ts) - epoch(coalesce(parsed, now_ts)) > 86400 THEN 'late'
            WHEN epoch(now_ts) - epoch(coalesce(parsed, now_ts)) < -86400 THEN 'future'
            ELSE 'on_time' END AS timeliness
FROM fields
