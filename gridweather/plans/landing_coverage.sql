-- Landed samples per product and day against points x steps per day.
WITH a AS (SELECT 'hourly' AS product, 'obs_hourly' AS table_name, 24 AS steps, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_hourly
  UNION ALL SELECT 'synop', 'obs_synop', 8, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_synop
  UNION ALL SELECT 'daily', 'obs_daily', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_daily
  UNION ALL SELECT 'kasvukausi', 'obs_tempsum', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_tempsum
  UNION ALL SELECT 'snow', 'obs_snow', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_snow),
pts AS (SELECT product, count(DISTINCT (latitude, longitude)) AS n_points FROM a GROUP BY product),
d AS (SELECT product, any_value(steps) AS steps, CAST(timestamp AS DATE) AS date, count(DISTINCT (timestamp, latitude, longitude)) AS n_rows FROM a GROUP BY product, date)
SELECT d.product, d.date, pts.n_points, d.n_rows, pts.n_points * d.steps AS expected, pts.n_points * d.steps - d.n_rows AS missing
FROM d JOIN pts USING (product)
