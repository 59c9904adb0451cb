-- Synop minus hourly values at the same time and exact point.
WITH s AS (SELECT * FROM obs_synop QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1), h AS (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
SELECT s.timestamp, s.latitude, s.longitude,
       CASE WHEN isnan(s.Temperature) THEN NULL ELSE s.Temperature END - CASE WHEN isnan(h.Temperature) THEN NULL ELSE h.Temperature END AS temp_diff,
       CASE WHEN isnan(s.WindSpeedMS) THEN NULL ELSE s.WindSpeedMS END - CASE WHEN isnan(h.WindSpeedMS) THEN NULL ELSE h.WindSpeedMS END AS wind_diff,
       CASE WHEN isnan(s.Humidity) THEN NULL ELSE s.Humidity END - CASE WHEN isnan(h.Humidity) THEN NULL ELSE h.Humidity END AS humid_diff
FROM s JOIN h USING (timestamp, latitude, longitude)
