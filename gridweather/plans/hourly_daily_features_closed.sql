-- Rollup over 24 inclusive one-hour slices per run date, shared endpoints counted twice.
WITH cur AS (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1),
runs AS (SELECT DISTINCT run_date FROM obs_hourly),
slices AS (
  SELECT r.run_date, CAST(r.run_date AS TIMESTAMP) + h * INTERVAL 1 HOUR AS s,
         CAST(r.run_date AS TIMESTAMP) + (h + 1) * INTERVAL 1 HOUR AS e
  FROM runs r, range(24) t(h)
),
counted AS (
  SELECT s.run_date, c.* FROM slices s JOIN cur c ON c.timestamp >= s.s AND c.timestamp <= s.e
  WHERE Precipitation1h IS NOT NULL AND NOT isnan(Precipitation1h) AND Humidity IS NOT NULL AND NOT isnan(Humidity) AND WindSpeedMS IS NOT NULL AND NOT isnan(WindSpeedMS) AND Temperature IS NOT NULL AND NOT isnan(Temperature)
)
SELECT run_date, CAST(timestamp AS DATE) AS date, latitude, longitude,
       round_even(avg(Humidity), 1) AS rel_humid_avg, max(Humidity) AS rel_humid_max, min(Humidity) AS rel_humid_min,
       round_even(avg(WindSpeedMS), 1) AS wind_speed_avg, round_even(avg(0.6108 * exp((17.27 * Temperature) / (Temperature + 237.3)) * (Humidity / 100.0) * 10), 1) AS vapour_press
FROM counted
GROUP BY 1, 2, 3, 4
