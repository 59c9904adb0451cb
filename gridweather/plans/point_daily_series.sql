-- One record per in-region point with its date-ordered daily series.
WITH c AS (SELECT * FROM (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1) WHERE longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1)
SELECT latitude, longitude, CAST(count(*) AS INTEGER) AS n_days, min(CAST(timestamp AS DATE)) AS first_date,
       max(CAST(timestamp AS DATE)) AS last_date,
       list({'date': CAST(timestamp AS DATE), 'temp_mean': CASE WHEN isnan(DailyMeanTemperature) THEN NULL ELSE DailyMeanTemperature END, 'precip': CASE WHEN isnan(Precipitation24h) THEN NULL ELSE Precipitation24h END}
            ORDER BY CAST(timestamp AS DATE), CASE WHEN isnan(DailyMeanTemperature) THEN NULL ELSE DailyMeanTemperature END NULLS FIRST, CASE WHEN isnan(Precipitation24h) THEN NULL ELSE Precipitation24h END NULLS FIRST) AS series
FROM c GROUP BY 1, 2
