-- Two dates in a row with at least 10 degrees throughout and 6 humid hours.
WITH hourly AS (
  SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1
), days AS (
  SELECT CAST(timestamp AS DATE) AS date, latitude, longitude, min(Temperature) FILTER (NOT isnan(Temperature)) AS temp_min,
         count(DISTINCT hour(timestamp)) FILTER (Humidity >= 90 AND NOT isnan(Humidity)) AS humid_hours
  FROM hourly WHERE longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1
  GROUP BY ALL
)
SELECT *, coalesce(temp_min >= 10 AND humid_hours >= 6, false)
          AND EXISTS (SELECT 1 FROM days b WHERE b.latitude = a.latitude AND b.longitude = a.longitude AND b.date = a.date - 1 AND b.temp_min >= 10 AND b.humid_hours >= 6) AS risk
FROM days a
