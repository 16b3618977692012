-- Merged summaries labelled with the fixed bounds 2024-03-01 and 2024-03-29 (epoch ms).
-- with: merge_stats
SELECT key, 1709251200000::BIGINT AS ts, 1711670400000::BIGINT AS ts_end, count, mean, stddev, sum, min, max, first, last
FROM merge_stats
