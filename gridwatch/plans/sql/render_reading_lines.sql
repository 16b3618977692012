-- Text line of each normalised reading.
-- with: scada_ingest
SELECT tag_name || ' / ' || rec_date_time::VARCHAR || ' => ' || tag_value AS line FROM scada_ingest
