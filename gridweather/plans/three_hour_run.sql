-- Three-hourly output: current in-region synop rows with no missing measure.
SELECT timestamp, latitude, longitude, Temperature, WindSpeedMS, Humidity, CAST(timestamp AS DATE) AS run_date
FROM (
  SELECT * FROM obs_synop
  QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1
)
WHERE longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1
  AND Temperature IS NOT NULL AND NOT isnan(Temperature)
  AND WindSpeedMS IS NOT NULL AND NOT isnan(WindSpeedMS)
  AND Humidity IS NOT NULL AND NOT isnan(Humidity)
