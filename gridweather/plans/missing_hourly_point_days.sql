-- Current daily rows whose point and date have no complete current hourly row.
WITH d AS (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1), h AS (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1),
c AS (
  SELECT CAST(timestamp AS DATE) AS date, latitude, longitude, count(*) AS n_hourly,
         count(*) FILTER (WHERE (Precipitation1h IS NOT NULL AND NOT isnan(Precipitation1h)) AND (Humidity IS NOT NULL AND NOT isnan(Humidity)) AND (WindSpeedMS IS NOT NULL AND NOT isnan(WindSpeedMS)) AND (Temperature IS NOT NULL AND NOT isnan(Temperature))) AS n_complete
  FROM h GROUP BY 1, 2, 3
)
SELECT d.timestamp, d.latitude, d.longitude, coalesce(c.n_hourly, 0) AS n_hourly
FROM d LEFT JOIN c ON c.date = CAST(d.timestamp AS DATE) AND c.latitude = d.latitude AND c.longitude = d.longitude
WHERE coalesce(c.n_complete, 0) = 0
