-- Rows written per label and run date by publishing all four outputs.
WITH cd_d AS (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1),
ch_d AS (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1),
f_d AS (
  SELECT CAST(timestamp AS DATE) AS date, latitude, longitude,
         round_even(avg(Humidity), 1) AS rel_humid_avg, max(Humidity) AS rel_humid_max, min(Humidity) AS rel_humid_min,
         round_even(avg(WindSpeedMS), 1) AS wind_speed_avg, round_even(avg(0.6108 * exp((17.27 * Temperature) / (Temperature + 237.3)) * (Humidity / 100.0) * 10), 1) AS vapour_press
  FROM ch_d WHERE Precipitation1h IS NOT NULL AND NOT isnan(Precipitation1h) AND Humidity IS NOT NULL AND NOT isnan(Humidity) AND WindSpeedMS IS NOT NULL AND NOT isnan(WindSpeedMS) AND Temperature IS NOT NULL AND NOT isnan(Temperature) GROUP BY 1, 2, 3
),
out_d AS (
  SELECT d.timestamp, d.latitude, d.longitude, d.DailyMeanTemperature, d.MinimumTemperature24h, d.MaximumTemperature24h, d.Precipitation24h, d.MaximumWind, d.DailyGlobalRadiation, d.VolumetricSoilWaterLayer1,
         f.rel_humid_avg, f.rel_humid_max, f.rel_humid_min, f.wind_speed_avg, f.vapour_press, CAST(d.timestamp AS DATE) AS run_date
  FROM cd_d d JOIN f_d f ON f.date = CAST(d.timestamp AS DATE) AND f.latitude = d.latitude AND f.longitude = d.longitude
  WHERE d.longitude BETWEEN 19.0 AND 32.0 AND d.latitude BETWEEN 59.8 AND 70.1 AND d.DailyMeanTemperature IS NOT NULL AND NOT isnan(d.DailyMeanTemperature) AND d.MinimumTemperature24h IS NOT NULL AND NOT isnan(d.MinimumTemperature24h) AND d.MaximumTemperature24h IS NOT NULL AND NOT isnan(d.MaximumTemperature24h) AND d.Precipitation24h IS NOT NULL AND NOT isnan(d.Precipitation24h) AND d.MaximumWind IS NOT NULL AND NOT isnan(d.MaximumWind) AND d.DailyGlobalRadiation IS NOT NULL AND NOT isnan(d.DailyGlobalRadiation) AND d.VolumetricSoilWaterLayer1 IS NOT NULL AND NOT isnan(d.VolumetricSoilWaterLayer1)
),
o_s AS (
  SELECT timestamp, latitude, longitude, Temperature, WindSpeedMS, Humidity, CAST(timestamp AS DATE) AS run_date
  FROM (SELECT * FROM obs_synop QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1) WHERE longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1 AND Temperature IS NOT NULL AND NOT isnan(Temperature) AND WindSpeedMS IS NOT NULL AND NOT isnan(WindSpeedMS) AND Humidity IS NOT NULL AND NOT isnan(Humidity)
),
o_t AS (
  SELECT timestamp, latitude, longitude, EffectiveTemperatureSum, CAST(timestamp AS DATE) AS run_date
  FROM (SELECT * FROM obs_tempsum QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1) WHERE longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1 AND EffectiveTemperatureSum IS NOT NULL AND NOT isnan(EffectiveTemperatureSum)
),
o_n AS (
  SELECT timestamp, latitude, longitude, WaterEquivalentOfSnow, CAST(timestamp AS DATE) AS run_date
  FROM (SELECT * FROM obs_snow QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1) WHERE longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1 AND WaterEquivalentOfSnow IS NOT NULL AND NOT isnan(WaterEquivalentOfSnow)
),
counts AS (
  SELECT 'daily' AS label, run_date, count(*) AS row_count FROM out_d GROUP BY 2
  UNION ALL SELECT '3h', run_date, count(*) FROM o_s GROUP BY 2
  UNION ALL SELECT 'tempsum', run_date, count(*) FROM o_t GROUP BY 2
  UNION ALL SELECT 'snow', run_date, count(*) FROM o_n GROUP BY 2
)
SELECT label, run_date, 'weather_history/daily-automated/' || label || '-' || strftime(run_date, '%Y-%m-%d') || '.csv' AS path, row_count
FROM counts
