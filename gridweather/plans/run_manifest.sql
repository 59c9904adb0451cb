-- What each run landed per table.
WITH a AS (SELECT 'hourly' AS product, 'obs_hourly' AS table_name, 24 AS steps, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_hourly
  UNION ALL SELECT 'synop', 'obs_synop', 8, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_synop
  UNION ALL SELECT 'daily', 'obs_daily', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_daily
  UNION ALL SELECT 'kasvukausi', 'obs_tempsum', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_tempsum
  UNION ALL SELECT 'snow', 'obs_snow', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_snow)
SELECT table_name, run_date, count(*) AS n_rows, count(DISTINCT (latitude, longitude)) AS n_points,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM a GROUP BY 1, 2
