-- Rows landed more than 42 h 15 min after the end of their UTC day, per table and day.
WITH a AS (SELECT 'hourly' AS product, 'obs_hourly' AS table_name, 24 AS steps, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_hourly
  UNION ALL SELECT 'synop', 'obs_synop', 8, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_synop
  UNION ALL SELECT 'daily', 'obs_daily', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_daily
  UNION ALL SELECT 'kasvukausi', 'obs_tempsum', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_tempsum
  UNION ALL SELECT 'snow', 'obs_snow', 1, obs_id, timestamp, latitude, longitude, run_date, landed_at FROM obs_snow),
l AS (SELECT table_name, CAST(timestamp AS DATE) AS date,
             epoch_us(landed_at) - epoch_us(CAST(CAST(timestamp AS DATE) + 1 AS TIMESTAMP)) AS late_us FROM a)
SELECT table_name, date, count(*) FILTER (WHERE late_us > CAST(42 * 3600 + 15 * 60 AS BIGINT) * 1000000) AS n_late, count(*) AS n_rows,
       CAST(floor(max(late_us) / 1000000) AS BIGINT) AS max_late_seconds
FROM l GROUP BY 1, 2
HAVING count(*) FILTER (WHERE late_us > CAST(42 * 3600 + 15 * 60 AS BIGINT) * 1000000) > 0
