-- One summary per site.asset.tag key over all numeric readings.
-- with: scada_numeric_once
WITH r AS (SELECT *, site_id || '.' || asset || '.' || tag_name AS key FROM scada_numeric_once),
m AS (SELECT key, avg(value) AS mu FROM r GROUP BY key)
SELECT r.key, min(rec_date_time) AS ts, max(rec_date_time) AS ts_end, count(*) AS count, avg(value) AS mean,
       sqrt(avg((value - mu) * (value - mu))) AS stddev, sum(value) AS sum, min(value) AS min, max(value) AS max,
       first(value ORDER BY rec_date_time, message_id, item_index) AS first,
       last(value ORDER BY rec_date_time, message_id, item_index) AS last
FROM r JOIN m ON r.key = m.key GROUP BY r.key
