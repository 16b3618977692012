-- Mean delay from reading time to publish time per site, each message item once.
-- with: scada_items_checked
WITH r AS (SELECT DISTINCT message_id, item_index, site_id, rec_date_time, publish_time
           FROM scada_items_checked WHERE reason IS NULL)
SELECT site_id, avg((floor(epoch_us(publish_time) / 1000) - rec_date_time) / 1000.0) AS drift, count(*) AS readings
FROM r GROUP BY site_id
