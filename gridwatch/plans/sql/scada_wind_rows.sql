-- Wind layout of normalised readings.
-- with: scada_ingest
SELECT asset AS turbine, tag_name, tag_value, quality, rec_date_time, created_at FROM scada_ingest WHERE dest_table = 'wind'
