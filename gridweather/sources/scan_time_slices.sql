-- Current hourly rows of 2024-05-12 paired with the half-open one-hour slice holding them.
WITH slices AS (
  SELECT TIMESTAMP '2024-05-12 00:00:00' + h * INTERVAL 1 HOUR AS slice_start,
         least(TIMESTAMP '2024-05-12 00:00:00' + (h + 1) * INTERVAL 1 HOUR, TIMESTAMP '2024-05-13 00:00:00') AS slice_end
  FROM range(24) t(h)
), cur AS (
  SELECT * FROM obs_hourly
  QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1
)
SELECT s.slice_start, s.slice_end, c.timestamp, c.latitude, c.longitude
FROM slices s JOIN cur c ON c.timestamp >= s.slice_start AND c.timestamp < s.slice_end
