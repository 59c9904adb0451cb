-- Per month and in-region point: days, mean temperature, extremes and precipitation.
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, latitude, longitude, count(*) AS n_days,
       avg(CASE WHEN isnan(DailyMeanTemperature) THEN NULL ELSE DailyMeanTemperature END) AS temp_mean, min(CASE WHEN isnan(MinimumTemperature24h) THEN NULL ELSE MinimumTemperature24h END) AS temp_min,
       max(CASE WHEN isnan(MaximumTemperature24h) THEN NULL ELSE MaximumTemperature24h END) AS temp_max, sum(CASE WHEN isnan(Precipitation24h) THEN NULL ELSE Precipitation24h END) AS precip_sum,
       count(CASE WHEN isnan(Precipitation24h) THEN NULL ELSE Precipitation24h END) AS n_precip_days
FROM (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1) WHERE longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1 GROUP BY 1, 2, 3
