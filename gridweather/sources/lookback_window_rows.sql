-- Run window of as_of 2024-05-25 18:15: hourly rows of 2024-05-23, current among rows landed by as_of.
SELECT obs_id, timestamp, latitude, longitude, CASE WHEN isnan(Precipitation1h) THEN NULL ELSE Precipitation1h END AS Precipitation1h, CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END AS Humidity,
       CASE WHEN isnan(WindSpeedMS) THEN NULL ELSE WindSpeedMS END AS WindSpeedMS, CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS Temperature
FROM obs_hourly
WHERE timestamp >= TIMESTAMP '2024-05-23 00:00:00' AND timestamp < TIMESTAMP '2024-05-24 00:00:00'
  AND landed_at <= TIMESTAMP '2024-05-25 18:15:00'
QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1
