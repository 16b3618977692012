-- Every exploded SCADA item with its normalised fields and the first failed check.
-- with: scada_explode, resolved_tag_paths
WITH i AS (
    SELECT e.*, string_split(rtrim(replace(e.mqtt_topic, 'gateway/', ''), '/'), '/') AS parts, r.rule_id, r.asset, r.tag_name
    FROM scada_explode e LEFT JOIN resolved_tag_paths r ON e.ta = r.ta
)
SELECT message_id, item_index, parts[2] AS dest_table, parts[1] AS site_id, asset, tag_name,
       v AS tag_value, q AS quality,
       CASE WHEN regexp_full_match(t, '[+-]?\d+') THEN TRY_CAST(t AS BIGINT) END AS rec_date_time,
       CAST(floor(epoch(publish_time)) AS BIGINT) AS created_at, publish_time,
       CASE WHEN len(parts) < 2 THEN 'topic_segments'
            WHEN rule_id IS NULL THEN 'unknown_tag'
            WHEN asset = '' THEN 'empty_asset'
            WHEN NOT regexp_full_match(t, '[+-]?\d+') OR TRY_CAST(t AS BIGINT) IS NULL THEN 'bad_time'
       END AS reason
FROM i
