-- Per tenant and day: the sum of each inverter's greatest daily yield, and the irradiation.
-- with: metric_readings
WITH ok AS (
    SELECT *, CAST(event_time AS DATE) AS day FROM metric_readings
    WHERE timeliness IN ('on_time', 'late') AND isfinite(value) AND source_key <> 'NA' AND stream_name <> 'NA'
), yields AS (
    SELECT source_key, stream_name, day, max(value) AS top FROM ok WHERE measurement = 'DAILY_YIELD' GROUP BY ALL
), energy AS (SELECT source_key, day, sum(top) AS energy_yield, count(*) AS devices FROM yields GROUP BY ALL),
sun AS (
    SELECT source_key, day, avg(value) AS mean_irradiation, max(value) AS peak_irradiation
    FROM ok WHERE measurement = 'IRRADIATION' GROUP BY ALL
), known AS (SELECT source_key, count(DISTINCT stream_name) AS devices FROM yields GROUP BY ALL)
SELECT source_key, day, energy_yield, coalesce(e.devices, 0) AS reporting_devices,
       coalesce(k.devices, 0) AS known_devices, mean_irradiation, peak_irradiation
FROM energy e FULL JOIN sun USING (source_key, day) LEFT JOIN known k USING (source_key)
