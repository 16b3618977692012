-- Readings per site, table, reading day and quality code, each message item once.
-- with: scada_ingest
WITH r AS (SELECT DISTINCT message_id, item_index, site_id, dest_table, quality, rec_date_time FROM scada_ingest)
SELECT site_id, dest_table, strftime(make_timestamp(rec_date_time * 1000), '%Y%m%d') AS day, quality,
       count(*) AS readings
FROM r WHERE rec_date_time BETWEEN -62135596800000 AND 253402300799999
GROUP BY ALL
