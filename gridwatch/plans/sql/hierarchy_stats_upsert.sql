-- Current-state table after upserting the point summaries of device records.
-- with: point_stats
WITH inc AS (
    SELECT split_part(key, '.', 1) AS client_slug, split_part(key, '.', 2) AS plant_slug,
           split_part(key, '.', 3) AS device_type, split_part(key, '.', 4) AS source_key,
           split_part(key, '.', 5) AS stream_name, count, mean, stddev, sum, min, max, first, last,
           CAST(make_timestamp(ts_end * 1000) AS DATE) AS updated_at, ts_end AS o_ts, key AS o_key
    FROM point_stats WHERE len(string_split(key, '.')) >= 5
), b AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_slug, plant_slug, source_key, stream_name
                                                ORDER BY o_ts DESC, o_key DESC) AS rk FROM inc) WHERE rk = 1
)
SELECT coalesce(c.client_slug, b.client_slug) AS client_slug, coalesce(c.plant_slug, b.plant_slug) AS plant_slug,
       coalesce(c.device_type, b.device_type) AS device_type, coalesce(c.source_key, b.source_key) AS source_key,
       coalesce(c.stream_name, b.stream_name) AS stream_name,
       CASE WHEN b.client_slug IS NOT NULL THEN b.count ELSE c.count END AS count,
       CASE WHEN b.client_slug IS NOT NULL THEN b.mean ELSE c.mean END AS mean,
       CASE WHEN b.client_slug IS NOT NULL THEN b.stddev ELSE c.stddev END AS stddev,
       CASE WHEN b.client_slug IS NOT NULL THEN b.sum ELSE c.sum END AS sum,
       CASE WHEN b.client_slug IS NOT NULL THEN b.min ELSE c.min END AS min,
       CASE WHEN b.client_slug IS NOT NULL THEN b.max ELSE c.max END AS max,
       CASE WHEN b.client_slug IS NOT NULL THEN b.first ELSE c.first END AS first,
       CASE WHEN b.client_slug IS NOT NULL THEN b.last ELSE c.last END AS last,
       CASE WHEN b.client_slug IS NOT NULL THEN b.updated_at ELSE c.updated_at END AS updated_at
FROM stats_current c FULL OUTER JOIN b
  ON c.client_slug = b.client_slug AND c.plant_slug = b.plant_slug AND c.source_key = b.source_key
 AND c.stream_name = b.stream_name
