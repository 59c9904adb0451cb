-- Hourly rows as known at 2024-05-20 18:15:00.
SELECT * FROM obs_hourly WHERE landed_at <= TIMESTAMP '2024-05-20 18:15:00'
QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1
