-- Daily min/max temperature against the same day's hourly extremes.
WITH d AS (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1), h AS (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1),
e AS (SELECT CAST(timestamp AS DATE) AS date, latitude, longitude, min(Temperature) AS hourly_min, max(Temperature) AS hourly_max, count(*) AS n_hours
      FROM h WHERE (Temperature IS NOT NULL AND NOT isnan(Temperature)) GROUP BY 1, 2, 3)
SELECT d.timestamp, d.latitude, d.longitude, e.hourly_min, e.hourly_max, e.n_hours,
       e.hourly_min - d.MinimumTemperature24h AS min_gap, d.MaximumTemperature24h - e.hourly_max AS max_gap
FROM d JOIN e ON e.date = CAST(d.timestamp AS DATE) AND e.latitude = d.latitude AND e.longitude = d.longitude
WHERE (d.MinimumTemperature24h IS NOT NULL AND NOT isnan(d.MinimumTemperature24h)) AND (d.MaximumTemperature24h IS NOT NULL AND NOT isnan(d.MaximumTemperature24h))
