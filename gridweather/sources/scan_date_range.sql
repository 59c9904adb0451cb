-- Current hourly rows from 2024-05-10 00:00 up to, not including, 2024-05-12 00:00.
SELECT timestamp, latitude, longitude, CASE WHEN isnan(Precipitation1h) THEN NULL ELSE Precipitation1h END AS Precipitation1h, CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END AS Humidity,
       CASE WHEN isnan(WindSpeedMS) THEN NULL ELSE WindSpeedMS END AS WindSpeedMS, CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS Temperature
FROM obs_hourly
WHERE timestamp >= TIMESTAMP '2024-05-10 00:00:00' AND timestamp < TIMESTAMP '2024-05-12 00:00:00'
QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1
