-- Current hourly table: latest landing per sample, NaN as NULL.
SELECT timestamp, latitude, longitude, CASE WHEN isnan(Precipitation1h) THEN NULL ELSE Precipitation1h END AS Precipitation1h, CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END AS Humidity,
       CASE WHEN isnan(WindSpeedMS) THEN NULL ELSE WindSpeedMS END AS WindSpeedMS, CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS Temperature, obs_id, run_date, landed_at
FROM (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
