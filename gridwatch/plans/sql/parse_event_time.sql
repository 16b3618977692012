-- Event time of each accepted message, arrival second as fallback.
-- with: metric_messages_classified
SELECT msg_offset, timestamp, event_time, time_defaulted FROM metric_messages_classified
