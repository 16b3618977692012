-- Accepted log records that are no retries, with the deliveries of each message.
WITH accepted AS (
    SELECT *, regexp_replace(payload, '([:\[,]\s*)(-?Infinity|NaN)(\s*[,}\]])', '\1"\2"\3', 'g') AS doc FROM metric_messages
), spaced AS (
    SELECT *, coalesce(arrived_at > lag(arrived_at) OVER w + INTERVAL 120 SECOND, true) AS fresh
    FROM accepted WHERE doc IS NOT NULL AND json_valid(doc) AND json_type(doc) = 'OBJECT'
    WINDOW w AS (PARTITION BY payload ORDER BY arrived_at, msg_offset)
), chained AS (
    SELECT *, sum(fresh::INT) OVER (PARTITION BY payload ORDER BY arrived_at, msg_offset) AS chain FROM spaced
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY payload, chain) AS deliveries FROM chained
)
SELECT msg_offset, topic_part, msg_key, payload, timezone('UTC', arrived_at) AS arrived_at, deliveries FROM counted WHERE fresh
