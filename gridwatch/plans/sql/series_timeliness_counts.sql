-- Per tenant and device: message counts per class and defaulted.
-- with: metric_messages_classified
SELECT source_key, stream_name, count(*) AS total,
       count(*) FILTER (WHERE timeliness = 'on_time') AS on_time,
       count(*) FILTER (WHERE timeliness = 'late') AS late,
       count(*) FILTER (WHERE timeliness = 'future') AS future,
       count(*) FILTER (WHERE time_defaulted) AS defaulted
FROM metric_messages_classified GROUP BY source_key, stream_name
