-- Points outside the region box with how many tables and rows report them.
WITH a AS (SELECT 'hourly' AS product, 'obs_hourly' AS table_name, 24 AS steps, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_hourly
  UNION ALL SELECT 'synop', 'obs_synop', 8, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_synop
  UNION ALL SELECT 'daily', 'obs_daily', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_daily
  UNION ALL SELECT 'kasvukausi', 'obs_tempsum', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_tempsum
  UNION ALL SELECT 'snow', 'obs_snow', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_snow)
SELECT latitude, longitude, CAST(count(DISTINCT table_name) AS INTEGER) AS n_tables, count(*) AS n_rows
FROM a WHERE NOT (longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1)
GROUP BY 1, 2
