-- Stored partial summaries merged per key with the pooled (centred) variance.
WITH p AS (SELECT * FROM stat_partials WHERE count > 0),
t AS (SELECT key, sum(count) AS n, sum(sum) AS s, min(ts) AS mts, max(ts_end) AS mte FROM p GROUP BY key)
SELECT p.key, any_value(t.mts) AS ts, any_value(t.mte) AS ts_end, CAST(any_value(t.n) AS BIGINT) AS count,
       any_value(t.s) / any_value(t.n) AS mean,
       sqrt(sum(p.count * (p.stddev * p.stddev + (p.mean - t.s / t.n) * (p.mean - t.s / t.n))) / any_value(t.n)) AS stddev,
       any_value(t.s) AS sum, min(p.min) AS min, max(p.max) AS max,
       first(p.first ORDER BY p.ts, p.first) AS first, last(p.last ORDER BY p.ts_end, p.last) AS last
FROM p JOIN t ON p.key = t.key GROUP BY p.key
