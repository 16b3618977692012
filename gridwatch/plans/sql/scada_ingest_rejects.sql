-- Message-level and item-level SCADA rejects with their first reason.
-- with: scada_items_checked
SELECT message_id, NULL::INTEGER AS item_index,
       CASE WHEN mqtt_topic IS NULL OR mqtt_topic = '' THEN 'no_topic'
            WHEN NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) THEN 'malformed'
            ELSE 'no_data' END AS reason
FROM scada_batches
WHERE mqtt_topic IS NULL OR mqtt_topic = ''
   OR NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
   OR NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(json_extract(payload, '$.data')) = 'ARRAY'
                        AND json_array_length(json_extract(payload, '$.data')) > 0 END, false)
UNION ALL
SELECT message_id, item_index, reason FROM scada_items_checked WHERE reason IS NOT NULL
