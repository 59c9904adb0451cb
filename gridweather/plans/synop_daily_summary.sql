-- Daily summary of in-region three-hourly rows per point.
SELECT CAST(timestamp AS DATE) AS date, latitude, longitude, count(*) AS n_samples,
       avg(CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END) AS temp_mean, min(CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END) AS temp_min, max(CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END) AS temp_max,
       avg(CASE WHEN isnan(WindSpeedMS) THEN NULL ELSE WindSpeedMS END) AS wind_mean, min(CASE WHEN isnan(WindSpeedMS) THEN NULL ELSE WindSpeedMS END) AS wind_min, max(CASE WHEN isnan(WindSpeedMS) THEN NULL ELSE WindSpeedMS END) AS wind_max,
       avg(CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END) AS humid_mean, min(CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END) AS humid_min, max(CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END) AS humid_max
FROM (SELECT * FROM obs_synop QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1) WHERE longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1 GROUP BY 1, 2, 3
