-- Distinct topics with site, destination table and message count.
WITH t AS (
    SELECT mqtt_topic, string_split(rtrim(replace(mqtt_topic, 'gateway/', ''), '/'), '/') AS parts
    FROM scada_batches WHERE mqtt_topic IS NOT NULL
)
SELECT mqtt_topic, any_value(parts)[1] AS site_id,
       CASE WHEN len(any_value(parts)) >= 2 THEN any_value(parts)[2] END AS dest_table, count(*) AS messages
FROM t GROUP BY mqtt_topic
