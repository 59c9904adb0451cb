-- Daily output rows that differ between knowledge instants 2024-05-13 and 2024-06-10 (features unrounded).
WITH cd_a AS (SELECT * FROM obs_daily WHERE landed_at <= TIMESTAMP '2024-05-13 00:00:00' QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1),
ch_a AS (SELECT * FROM obs_hourly WHERE landed_at <= TIMESTAMP '2024-05-13 00:00:00' QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1),
f_a AS (
  SELECT CAST(timestamp AS DATE) AS date, latitude, longitude,
         avg(Humidity) AS rel_humid_avg, max(Humidity) AS rel_humid_max, min(Humidity) AS rel_humid_min,
         avg(WindSpeedMS) AS wind_speed_avg, avg(0.6108 * exp((17.27 * Temperature) / (Temperature + 237.3)) * (Humidity / 100.0) * 10) AS vapour_press
  FROM ch_a WHERE Precipitation1h IS NOT NULL AND NOT isnan(Precipitation1h) AND Humidity IS NOT NULL AND NOT isnan(Humidity) AND WindSpeedMS IS NOT NULL AND NOT isnan(WindSpeedMS) AND Temperature IS NOT NULL AND NOT isnan(Temperature) GROUP BY 1, 2, 3
),
out_a AS (
  SELECT d.timestamp, d.latitude, d.longitude, d.DailyMeanTemperature, d.MinimumTemperature24h, d.MaximumTemperature24h, d.Precipitation24h, d.MaximumWind, d.DailyGlobalRadiation, d.VolumetricSoilWaterLayer1,
         f.rel_humid_avg, f.rel_humid_max, f.rel_humid_min, f.wind_speed_avg, f.vapour_press, CAST(d.timestamp AS DATE) AS run_date
  FROM cd_a d JOIN f_a f ON f.date = CAST(d.timestamp AS DATE) AND f.latitude = d.latitude AND f.longitude = d.longitude
  WHERE d.longitude BETWEEN 19.0 AND 32.0 AND d.latitude BETWEEN 59.8 AND 70.1 AND d.DailyMeanTemperature IS NOT NULL AND NOT isnan(d.DailyMeanTemperature) AND d.MinimumTemperature24h IS NOT NULL AND NOT isnan(d.MinimumTemperature24h) AND d.MaximumTemperature24h IS NOT NULL AND NOT isnan(d.MaximumTemperature24h) AND d.Precipitation24h IS NOT NULL AND NOT isnan(d.Precipitation24h) AND d.MaximumWind IS NOT NULL AND NOT isnan(d.MaximumWind) AND d.DailyGlobalRadiation IS NOT NULL AND NOT isnan(d.DailyGlobalRadiation) AND d.VolumetricSoilWaterLayer1 IS NOT NULL AND NOT isnan(d.VolumetricSoilWaterLayer1)
),
cd_b AS (SELECT * FROM obs_daily WHERE landed_at <= TIMESTAMP '2024-06-10 00:00:00' QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1),
ch_b AS (SELECT * FROM obs_hourly WHERE landed_at <= TIMESTAMP '2024-06-10 00:00:00' QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1),
f_b AS (
  SELECT CAST(timestamp AS DATE) AS date, latitude, longitude,
         avg(Humidity) AS rel_humid_avg, max(Humidity) AS rel_humid_max, min(Humidity) AS rel_humid_min,
         avg(WindSpeedMS) AS wind_speed_avg, avg(0.6108 * exp((17.27 * Temperature) / (Temperature + 237.3)) * (Humidity / 100.0) * 10) AS vapour_press
  FROM ch_b WHERE Precipitation1h IS NOT NULL AND NOT isnan(Precipitation1h) AND Humidity IS NOT NULL AND NOT isnan(Humidity) AND WindSpeedMS IS NOT NULL AND NOT isnan(WindSpeedMS) AND Temperature IS NOT NULL AND NOT isnan(Temperature) GROUP BY 1, 2, 3
),
out_b AS (
  SELECT d.timestamp, d.latitude, d.longitude, d.DailyMeanTemperature, d.MinimumTemperature24h, d.MaximumTemperature24h, d.Precipitation24h, d.MaximumWind, d.DailyGlobalRadiation, d.VolumetricSoilWaterLayer1,
         f.rel_humid_avg, f.rel_humid_max, f.rel_humid_min, f.wind_speed_avg, f.vapour_press, CAST(d.timestamp AS DATE) AS run_date
  FROM cd_b d JOIN f_b f ON f.date = CAST(d.timestamp AS DATE) AND f.latitude = d.latitude AND f.longitude = d.longitude
  WHERE d.longitude BETWEEN 19.0 AND 32.0 AND d.latitude BETWEEN 59.8 AND 70.1 AND d.DailyMeanTemperature IS NOT NULL AND NOT isnan(d.DailyMeanTemperature) AND d.MinimumTemperature24h IS NOT NULL AND NOT isnan(d.MinimumTemperature24h) AND d.MaximumTemperature24h IS NOT NULL AND NOT isnan(d.MaximumTemperature24h) AND d.Precipitation24h IS NOT NULL AND NOT isnan(d.Precipitation24h) AND d.MaximumWind IS NOT NULL AND NOT isnan(d.MaximumWind) AND d.DailyGlobalRadiation IS NOT NULL AND NOT isnan(d.DailyGlobalRadiation) AND d.VolumetricSoilWaterLayer1 IS NOT NULL AND NOT isnan(d.VolumetricSoilWaterLayer1)
),
j AS (
  SELECT coalesce(a.timestamp, b.timestamp) AS timestamp, coalesce(a.latitude, b.latitude) AS latitude,
         coalesce(a.longitude, b.longitude) AS longitude, a.timestamp IS NULL AS only_b, b.timestamp IS NULL AS only_a,
         list_filter([CASE WHEN a.DailyMeanTemperature IS NOT DISTINCT FROM b.DailyMeanTemperature THEN NULL ELSE 'DailyMeanTemperature' END, CASE WHEN a.MinimumTemperature24h IS NOT DISTINCT FROM b.MinimumTemperature24h THEN NULL ELSE 'MinimumTemperature24h' END, CASE WHEN a.MaximumTemperature24h IS NOT DISTINCT FROM b.MaximumTemperature24h THEN NULL ELSE 'MaximumTemperature24h' END, CASE WHEN a.Precipitation24h IS NOT DISTINCT FROM b.Precipitation24h THEN NULL ELSE 'Precipitation24h' END, CASE WHEN a.MaximumWind IS NOT DISTINCT FROM b.MaximumWind THEN NULL ELSE 'MaximumWind' END, CASE WHEN a.DailyGlobalRadiation IS NOT DISTINCT FROM b.DailyGlobalRadiation THEN NULL ELSE 'DailyGlobalRadiation' END, CASE WHEN a.VolumetricSoilWaterLayer1 IS NOT DISTINCT FROM b.VolumetricSoilWaterLayer1 THEN NULL ELSE 'VolumetricSoilWaterLayer1' END, CASE WHEN a.rel_humid_avg IS NOT DISTINCT FROM b.rel_humid_avg OR abs(a.rel_humid_avg - b.rel_humid_avg) <= 1e-9 * greatest(abs(a.rel_humid_avg), abs(b.rel_humid_avg)) THEN NULL ELSE 'rel_humid_avg' END, CASE WHEN a.rel_humid_max IS NOT DISTINCT FROM b.rel_humid_max OR abs(a.rel_humid_max - b.rel_humid_max) <= 1e-9 * greatest(abs(a.rel_humid_max), abs(b.rel_humid_max)) THEN NULL ELSE 'rel_humid_max' END, CASE WHEN a.rel_humid_min IS NOT DISTINCT FROM b.rel_humid_min OR abs(a.rel_humid_min - b.rel_humid_min) <= 1e-9 * greatest(abs(a.rel_humid_min), abs(b.rel_humid_min)) THEN NULL ELSE 'rel_humid_min' END, CASE WHEN a.wind_speed_avg IS NOT DISTINCT FROM b.wind_speed_avg OR abs(a.wind_speed_avg - b.wind_speed_avg) <= 1e-9 * greatest(abs(a.wind_speed_avg), abs(b.wind_speed_avg)) THEN NULL ELSE 'wind_speed_avg' END, CASE WHEN a.vapour_press IS NOT DISTINCT FROM b.vapour_press OR abs(a.vapour_press - b.vapour_press) <= 1e-9 * greatest(abs(a.vapour_press), abs(b.vapour_press)) THEN NULL ELSE 'vapour_press' END], lambda x: x IS NOT NULL) AS cols
  FROM out_a a FULL OUTER JOIN out_b b ON a.timestamp = b.timestamp AND a.latitude = b.latitude AND a.longitude = b.longitude
)
SELECT timestamp, latitude, longitude,
       CASE WHEN only_b THEN 'added' WHEN only_a THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN only_a OR only_b THEN []::VARCHAR[] ELSE cols END AS changed_columns
FROM j WHERE only_a OR only_b OR len(cols) > 0
