-- Per tenant, the number of accepted messages that arrived earlier.
-- with: metric_messages_classified
SELECT msg_offset, source_key, stream_name,
       row_number() OVER (PARTITION BY source_key ORDER BY arrived_at, msg_offset) - 1 AS seq
FROM metric_messages_classified
