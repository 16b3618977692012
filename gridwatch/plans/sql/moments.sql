-- Central moments of finite on-time readings per tenant and measurement.
-- with: metric_readings
WITH r AS (
    SELECT source_key, measurement, value FROM metric_readings
    WHERE timeliness = 'on_time' AND value IS NOT NULL AND isfinite(value)
), m AS (
    SELECT source_key, measurement, avg(value) AS mu FROM r GROUP BY ALL
), c AS (
    SELECT r.source_key, r.measurement, count(*) AS n, avg(value) AS mean,
           avg(pow(value - mu, 2)) AS m2, avg(pow(value - mu, 3)) AS m3, avg(pow(value - mu, 4)) AS m4
    FROM r JOIN m USING (source_key, measurement) GROUP BY r.source_key, r.measurement
)
SELECT source_key, measurement, n AS count, mean, m2 AS variance,
       CASE WHEN n > 1 AND m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
       CASE WHEN n > 1 AND m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM c
