-- History rolled up to one summary per series and stored day, identical rows once.
-- with: history_stats
WITH k AS (SELECT DISTINCT * FROM history_stats WHERE count > 0),
t AS (SELECT source_key, stream_name, day, sum(count) AS n, sum(sum) AS s, min(ts) AS mts, max(ts_end) AS mte
      FROM k GROUP BY source_key, stream_name, day)
SELECT k.source_key, k.stream_name, k.day, any_value(t.mts) AS ts, any_value(t.mte) AS ts_end,
       CAST(any_value(t.n) AS BIGINT) AS count, any_value(t.s) / any_value(t.n) AS mean,
       sqrt(sum(k.count * (k.stddev * k.stddev + (k.mean - t.s / t.n) * (k.mean - t.s / t.n))) / any_value(t.n)) AS stddev,
       any_value(t.s) AS sum, min(k.min) AS min, max(k.max) AS max,
       first(k.first ORDER BY k.ts, k.first) AS first, last(k.last ORDER BY k.ts_end, k.last) AS last
FROM k JOIN t ON k.source_key = t.source_key AND k.stream_name = t.stream_name AND k.day = t.day
GROUP BY k.source_key, k.stream_name, k.day
