-- Days strictly between a point's present daily mean temperatures, filled linearly.
WITH d AS (
  SELECT latitude, longitude, CAST(timestamp AS DATE) AS d0, avg(DailyMeanTemperature) AS v0
  FROM (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1) WHERE (DailyMeanTemperature IS NOT NULL AND NOT isnan(DailyMeanTemperature)) GROUP BY 1, 2, 3
), p AS (
  SELECT *, lead(d0) OVER (PARTITION BY latitude, longitude ORDER BY d0) AS d1,
            lead(v0) OVER (PARTITION BY latitude, longitude ORDER BY d0) AS v1 FROM d
), g AS (
  SELECT *, CAST(unnest(generate_series(d0 + 1, d1 - 1, INTERVAL 1 DAY)) AS DATE) AS date FROM p WHERE d1 - d0 > 1
)
SELECT latitude, longitude, date, v0 + (v1 - v0) * (date - d0) / (d1 - d0) AS filled, CAST(d1 - d0 - 1 AS INTEGER) AS gap_days
FROM g
