-- Each window next to all rows of its series at the same hour of the 14 dates before.
-- with: history_stats
WITH r AS (
    SELECT DISTINCT * FROM history_stats WHERE count > 0 AND isfinite(mean) AND isfinite(stddev) AND isfinite(sum)
), w AS (
    SELECT source_key, stream_name, ts, sum(sum) / sum(count) AS mean FROM r GROUP BY source_key, stream_name, ts
), pairs AS (
    SELECT w.source_key, w.stream_name, w.ts, w.mean AS own, r.ts AS earlier, r.count, r.mean, r.stddev, r.sum
    FROM w JOIN r ON r.source_key = w.source_key AND r.stream_name = w.stream_name AND hour(r.ts) = hour(w.ts)
     AND CAST(r.ts AS DATE) BETWEEN CAST(w.ts AS DATE) - 14 AND CAST(w.ts AS DATE) - 1
), totals AS (
    SELECT source_key, stream_name, ts, sum(count) AS n, sum(sum) / sum(count) AS usual_mean,
           count(DISTINCT earlier) AS usual_windows
    FROM pairs GROUP BY ALL
), usual AS (
    SELECT source_key, stream_name, ts, any_value(usual_mean) AS usual_mean, any_value(usual_windows) AS usual_windows,
           sqrt(sum(count * (stddev * stddev + (mean - usual_mean) * (mean - usual_mean))) / any_value(n)) AS deviation
    FROM pairs JOIN totals USING (source_key, stream_name, ts) GROUP BY source_key, stream_name, ts
), rounded AS (
    SELECT *, CASE WHEN deviation <= 1e-9 * abs(usual_mean) THEN 0 ELSE deviation END AS usual_stddev FROM usual
)
SELECT w.source_key, w.stream_name, w.ts, w.mean, u.usual_mean, u.usual_stddev,
       coalesce(u.usual_windows, 0) AS usual_windows,
       CASE WHEN u.usual_stddev > 0 THEN (w.mean - u.usual_mean) / u.usual_stddev END AS score
FROM w LEFT JOIN rounded u ON u.source_key = w.source_key AND u.stream_name = w.stream_name AND u.ts = w.ts
