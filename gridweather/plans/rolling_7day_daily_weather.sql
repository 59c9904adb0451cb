-- Trailing seven-day mean temperature and precipitation total per point and date.
WITH c AS (SELECT CAST(timestamp AS DATE) AS date, latitude, longitude, CASE WHEN isnan(DailyMeanTemperature) THEN NULL ELSE DailyMeanTemperature END AS t, CASE WHEN isnan(Precipitation24h) THEN NULL ELSE Precipitation24h END AS p
           FROM (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)),
days AS (SELECT DISTINCT date, latitude, longitude FROM c)
SELECT d.date, d.latitude, d.longitude, avg(c.t) AS temp_mean_7d, count(c.t) AS n_temp_days,
       sum(c.p) AS precip_7d, count(c.p) AS n_precip_days
FROM days d JOIN c ON c.latitude = d.latitude AND c.longitude = d.longitude AND c.date BETWEEN d.date - 6 AND d.date
GROUP BY 1, 2, 3
