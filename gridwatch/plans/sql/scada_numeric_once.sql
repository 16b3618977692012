-- Numeric readings, each delivered message item once.
-- with: numeric_values, scada_ingest
SELECT DISTINCT s.message_id, s.item_index, s.site_id, s.asset, s.tag_name, s.rec_date_time, n.value
FROM scada_ingest s JOIN (SELECT DISTINCT message_id, item_index, value FROM numeric_values) n
  ON s.message_id = n.message_id AND s.item_index = n.item_index
WHERE n.value IS DISTINCT FROM -9999.0
