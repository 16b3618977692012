-- 15-minute summaries per point key; first and last by (time, value).
-- with: record_points
WITH r AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, make_timestamp(ts * 1000)) AS w FROM record_points),
m AS (SELECT key, w, avg(value) AS mu FROM r GROUP BY key, w)
SELECT r.key, r.w AS ts, r.w + INTERVAL 15 MINUTE AS ts_end, count(*) AS count, avg(value) AS mean,
       sqrt(avg((value - mu) * (value - mu))) AS stddev, sum(value) AS sum, min(value) AS min, max(value) AS max,
       first(value ORDER BY ts, value) AS first, last(value ORDER BY ts, value) AS last
FROM r JOIN m ON r.key = m.key AND r.w = m.w GROUP BY r.key, r.w
