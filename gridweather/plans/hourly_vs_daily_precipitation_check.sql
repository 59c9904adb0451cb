-- Daily precipitation against the sum of the same point's present hourly precipitation.
WITH d AS (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1), h AS (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1),
s AS (SELECT CAST(timestamp AS DATE) AS date, latitude, longitude, count(*) AS n_hours, sum(Precipitation1h) AS hourly_sum
      FROM h WHERE (Precipitation1h IS NOT NULL AND NOT isnan(Precipitation1h)) GROUP BY 1, 2, 3)
SELECT d.timestamp, d.latitude, d.longitude, s.n_hours, s.hourly_sum, d.Precipitation24h AS daily_value,
       d.Precipitation24h - s.hourly_sum AS diff
FROM d JOIN s ON s.date = CAST(d.timestamp AS DATE) AND s.latitude = d.latitude AND s.longitude = d.longitude
WHERE (d.Precipitation24h IS NOT NULL AND NOT isnan(d.Precipitation24h))
