-- Point keys with fewer than five dotted parts, quarantined from the current-state upsert.
-- with: point_stats
SELECT key, ts, ts_end, 'short_key' AS reason FROM point_stats WHERE len(string_split(key, '.')) < 5
