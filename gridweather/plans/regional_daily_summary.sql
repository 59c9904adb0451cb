-- Region-wide daily statistics of the daily product.
SELECT CAST(timestamp AS DATE) AS date, count(*) AS n_points, count(CASE WHEN isnan(DailyMeanTemperature) THEN NULL ELSE DailyMeanTemperature END) AS n_temp,
       avg(CASE WHEN isnan(DailyMeanTemperature) THEN NULL ELSE DailyMeanTemperature END) AS temp_mean, min(CASE WHEN isnan(DailyMeanTemperature) THEN NULL ELSE DailyMeanTemperature END) AS temp_min,
       max(CASE WHEN isnan(DailyMeanTemperature) THEN NULL ELSE DailyMeanTemperature END) AS temp_max, avg(CASE WHEN isnan(Precipitation24h) THEN NULL ELSE Precipitation24h END) AS precip_mean
FROM (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1) WHERE longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1 GROUP BY 1
