-- Mean power per turbine and half metre a second of wind, and the site's mean.
-- with: scada_window_stats
WITH pairs AS (
    SELECT w.site_id, w.asset, w.mean AS wind, p.mean AS power, floor(round(w.mean, 6) / 0.5) * 0.5 AS wind_bin
    FROM scada_window_stats w JOIN scada_window_stats p ON w.site_id = p.site_id AND w.asset = p.asset AND w.ts = p.ts
    WHERE w.tag_name = 'WindSpeed' AND p.tag_name = 'ActivePower' AND isfinite(w.mean) AND isfinite(p.mean)
), site AS (SELECT site_id, wind_bin, avg(power) AS site_power FROM pairs GROUP BY ALL)
SELECT site_id, asset, wind_bin, count(*) AS windows, avg(wind) AS mean_wind, avg(power) AS mean_power,
       any_value(site_power) AS site_power
FROM pairs JOIN site USING (site_id, wind_bin) GROUP BY site_id, asset, wind_bin
