-- Gaps of more than 15 minutes between consecutive distinct reading times per point key.
-- with: record_points
WITH t AS (SELECT DISTINCT key, ts FROM record_points),
l AS (SELECT key, ts, lag(ts) OVER (PARTITION BY key ORDER BY ts) AS prev FROM t)
SELECT key, prev AS gap_start, ts AS gap_end, ts - prev AS gap_ms FROM l WHERE prev IS NOT NULL AND ts - prev > 900000
