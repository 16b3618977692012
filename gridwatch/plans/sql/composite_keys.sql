-- Dotted keys at four levels of each normalised reading.
-- with: scada_ingest
SELECT message_id, item_index, site_id || '.' || asset || '.' || tag_name AS key_site_asset_tag,
       site_id || '.' || asset AS key_site_asset, site_id || '.' || tag_name AS key_site_tag,
       asset || '.' || tag_name AS key_asset_tag
FROM scada_ingest
