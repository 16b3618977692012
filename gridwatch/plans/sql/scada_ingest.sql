-- Normalised SCADA readings of the items that pass every check.
-- with: scada_items_checked
SELECT message_id, item_index, dest_table, site_id, asset, tag_name, tag_value, quality, rec_date_time, created_at
FROM scada_items_checked WHERE reason IS NULL
