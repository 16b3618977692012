-- Merged summaries with at least five key parts, split into hierarchy columns.
-- with: merge_stats
SELECT split_part(key, '.', 1) AS client_slug, split_part(key, '.', 2) AS plant_slug,
       split_part(key, '.', 3) AS device_type, split_part(key, '.', 4) AS source_key,
       split_part(key, '.', 5) AS stream_name, count, mean, stddev, sum, min, max, first, last,
       CAST(make_timestamp(ts_end * 1000) AS DATE) AS updated_at
FROM merge_stats WHERE len(string_split(key, '.')) >= 5
