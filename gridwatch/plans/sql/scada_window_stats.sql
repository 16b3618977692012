-- 15-minute statistics per site, asset and tag of numeric readings.
-- with: scada_numeric_once
WITH r AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, make_timestamp(rec_date_time * 1000)) AS ts FROM scada_numeric_once),
m AS (SELECT site_id, asset, tag_name, ts, avg(value) AS mu FROM r GROUP BY ALL)
SELECT r.site_id, r.asset, r.tag_name, r.ts, r.ts + INTERVAL 15 MINUTE AS ts_end, count(*) AS count,
       avg(value) AS mean, sqrt(avg((value - mu) * (value - mu))) AS stddev, sum(value) AS sum,
       min(value) AS min, max(value) AS max,
       first(value ORDER BY rec_date_time, message_id, item_index) AS first,
       last(value ORDER BY rec_date_time, message_id, item_index) AS last
FROM r JOIN m ON r.site_id = m.site_id AND r.asset = m.asset AND r.tag_name = m.tag_name AND r.ts = m.ts
GROUP BY r.site_id, r.asset, r.tag_name, r.ts
