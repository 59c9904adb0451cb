-- Run dates missing inside each table's span, and whether other runs covered that data date.
WITH a AS (SELECT 'hourly' AS product, 'obs_hourly' AS table_name, 24 AS steps, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_hourly
  UNION ALL SELECT 'synop', 'obs_synop', 8, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_synop
  UNION ALL SELECT 'daily', 'obs_daily', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_daily
  UNION ALL SELECT 'kasvukausi', 'obs_tempsum', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_tempsum
  UNION ALL SELECT 'snow', 'obs_snow', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_snow),
span AS (SELECT table_name, min(run_date) AS lo, max(run_date) AS hi FROM a GROUP BY 1),
every AS (SELECT table_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS run_date FROM span)
SELECT e.table_name AS "table", e.run_date,
       EXISTS (SELECT 1 FROM a x WHERE x.table_name = e.table_name AND CAST(x.timestamp AS DATE) = e.run_date) AS covered
FROM every e
WHERE NOT EXISTS (SELECT 1 FROM a x WHERE x.table_name = e.table_name AND x.run_date = e.run_date)
