-- Stored statistics history (timestamps as UTC wall time).
SELECT source_key, stream_name, timezone('UTC', ts) AS ts, timezone('UTC', ts_end) AS ts_end, count, mean, stddev, sum,
       min, max, first, last, day FROM stats_history
