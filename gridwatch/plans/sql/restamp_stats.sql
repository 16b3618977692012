-- History rows with bounds moved to the UTC day of their start.
-- with: history_stats
SELECT source_key, stream_name, date_trunc('day', ts) AS ts, date_trunc('day', ts) + INTERVAL 1 DAY AS ts_end,
       count, mean, stddev, sum, min, max, first, last, day FROM history_stats
