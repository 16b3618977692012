-- History after appending measurement window statistics routed to their end day.
-- with: history_stats, partition_by_end_day
SELECT * FROM history_stats
UNION ALL
SELECT source_key, stream_name, ts, ts_end, count, mean, stddev, sum, min, max, first, last, day FROM partition_by_end_day
