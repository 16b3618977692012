-- Drift and class of each accepted message.
-- with: metric_messages_classified
SELECT msg_offset, event_time, now, drift, timeliness FROM metric_messages_classified
