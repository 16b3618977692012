-- Tenant and device of each accepted message.
-- with: metric_messages_classified
SELECT msg_offset, source_key, stream_name FROM metric_messages_classified
