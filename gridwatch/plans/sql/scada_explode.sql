-- One row per item of each SCADA message that has a topic and a non-empty data array.
WITH ok AS (
    SELECT message_id, mqtt_topic, publish_time, json_extract(payload, '$.data') AS data
    FROM scada_batches
    WHERE mqtt_topic IS NOT NULL AND mqtt_topic <> ''
      AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
      AND coalesce(json_type(json_extract(payload, '$.data')) = 'ARRAY', false)
      AND json_array_length(json_extract(payload, '$.data')) > 0
), items AS (
    SELECT message_id, mqtt_topic, publish_time,
           unnest(CAST(data AS JSON[])) AS el, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS idx
    FROM ok
)
SELECT message_id, idx::INTEGER AS item_index, mqtt_topic, timezone('UTC', publish_time) AS publish_time,
       coalesce(el ->> 't', '') AS t, coalesce(el ->> 'ta', '') AS ta,
       coalesce(el ->> 'q', '') AS q, coalesce(el ->> 'v', '') AS v
FROM items
