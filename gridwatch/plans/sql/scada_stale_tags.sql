-- Per site, asset and tag: last reading time and silence at the site's latest publish time.
-- with: scada_items_checked
WITH r AS (SELECT DISTINCT message_id, item_index, site_id, asset, tag_name, rec_date_time, publish_time
           FROM scada_items_checked WHERE reason IS NULL),
s AS (SELECT site_id, max(floor(epoch_us(publish_time) / 1000)) AS site_last FROM r GROUP BY site_id)
SELECT r.site_id, r.asset, r.tag_name, max(r.rec_date_time) AS last_reading, count(*) AS readings,
       (any_value(s.site_last) - max(r.rec_date_time)) / 1000.0 AS silent_seconds
FROM r JOIN s ON r.site_id = s.site_id GROUP BY r.site_id, r.asset, r.tag_name
