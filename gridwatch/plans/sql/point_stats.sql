-- One summary per point key; first and last by (time, value).
-- with: record_points
WITH m AS (SELECT key, avg(value) AS mu FROM record_points GROUP BY key)
SELECT r.key, min(ts) AS ts, max(ts) AS ts_end, count(*) AS count, avg(value) AS mean,
       sqrt(avg((value - mu) * (value - mu))) AS stddev, sum(value) AS sum, min(value) AS min, max(value) AS max,
       first(value ORDER BY ts, value) AS first, last(value ORDER BY ts, value) AS last
FROM record_points r JOIN m ON r.key = m.key GROUP BY r.key
