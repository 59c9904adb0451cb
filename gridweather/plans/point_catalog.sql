-- Every landed grid point with region membership and reporting products.
WITH a AS (SELECT 'hourly' AS product, 'obs_hourly' AS table_name, 24 AS steps, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_hourly
  UNION ALL SELECT 'synop', 'obs_synop', 8, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_synop
  UNION ALL SELECT 'daily', 'obs_daily', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_daily
  UNION ALL SELECT 'kasvukausi', 'obs_tempsum', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_tempsum
  UNION ALL SELECT 'snow', 'obs_snow', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_snow)
SELECT latitude, longitude, (longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1) AS in_region,
       bool_or(table_name = 'obs_hourly') AS has_hourly, bool_or(table_name = 'obs_synop') AS has_synop,
       bool_or(table_name = 'obs_daily') AS has_daily, bool_or(table_name = 'obs_tempsum') AS has_tempsum,
       bool_or(table_name = 'obs_snow') AS has_snow, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM a GROUP BY 1, 2
