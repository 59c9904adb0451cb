-- Current synop rows with 2024-05-20 06:00:00 <= timestamp < 2024-05-21 06:00:00.
SELECT timestamp, latitude, longitude, CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS Temperature, CASE WHEN isnan(WindSpeedMS) THEN NULL ELSE WindSpeedMS END AS WindSpeedMS,
       CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END AS Humidity
FROM obs_synop
WHERE timestamp >= TIMESTAMP '2024-05-20 06:00:00' AND timestamp < TIMESTAMP '2024-05-21 06:00:00'
QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1
