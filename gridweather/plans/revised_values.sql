-- Superseded hourly rows whose measures differ from the current row of their sample.
WITH cur AS (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1),
o AS (SELECT obs_id, timestamp, latitude, longitude, landed_at, CASE WHEN isnan(Precipitation1h) THEN NULL ELSE Precipitation1h END AS p, CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END AS h,
             CASE WHEN isnan(WindSpeedMS) THEN NULL ELSE WindSpeedMS END AS w, CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS t FROM obs_hourly),
n AS (SELECT obs_id, timestamp, latitude, longitude, landed_at, CASE WHEN isnan(Precipitation1h) THEN NULL ELSE Precipitation1h END AS p, CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END AS h,
             CASE WHEN isnan(WindSpeedMS) THEN NULL ELSE WindSpeedMS END AS w, CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS t FROM cur)
SELECT DISTINCT o.timestamp, o.latitude, o.longitude, o.obs_id AS old_obs_id, n.obs_id AS new_obs_id,
       o.h AS old_humidity, n.h AS new_humidity, o.t AS old_temperature, n.t AS new_temperature,
       o.landed_at AS old_landed_at, n.landed_at AS new_landed_at
FROM o JOIN n USING (timestamp, latitude, longitude)
WHERE o.p IS DISTINCT FROM n.p OR o.h IS DISTINCT FROM n.h OR o.w IS DISTINCT FROM n.w OR o.t IS DISTINCT FROM n.t
