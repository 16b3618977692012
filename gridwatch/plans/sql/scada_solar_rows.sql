-- Solar layout of normalised readings; created_at is the event second.
-- with: scada_ingest
SELECT asset AS root, tag_name, tag_value, quality, CAST(floor(rec_date_time / 1000) AS BIGINT) AS created_at
FROM scada_ingest WHERE dest_table = 'solar'
