-- Daily output restricted to run dates 2024-05-10 .. 2024-05-24.
SELECT * FROM (
WITH cur_daily AS (
  SELECT * FROM obs_daily
  QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1
), cur_hourly AS (
  SELECT * FROM obs_hourly
  QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1
), complete AS (
  SELECT CAST(timestamp AS DATE) AS date, latitude, longitude, Humidity, WindSpeedMS,
         0.6108 * exp((17.27 * Temperature) / (Temperature + 237.3)) * (Humidity / 100.0) * 10 AS vp
  FROM cur_hourly
  WHERE Precipitation1h IS NOT NULL AND NOT isnan(Precipitation1h)
    AND Humidity IS NOT NULL AND NOT isnan(Humidity)
    AND WindSpeedMS IS NOT NULL AND NOT isnan(WindSpeedMS)
    AND Temperature IS NOT NULL AND NOT isnan(Temperature)
), features AS (
  SELECT date, latitude, longitude,
         round_even(avg(Humidity), 1) AS rel_humid_avg, max(Humidity) AS rel_humid_max, min(Humidity) AS rel_humid_min,
         round_even(avg(WindSpeedMS), 1) AS wind_speed_avg, round_even(avg(vp), 1) AS vapour_press
  FROM complete GROUP BY date, latitude, longitude
)
SELECT d.timestamp, d.latitude, d.longitude, d.DailyMeanTemperature, d.MinimumTemperature24h, d.MaximumTemperature24h,
       d.Precipitation24h, d.MaximumWind, d.DailyGlobalRadiation, d.VolumetricSoilWaterLayer1,
       f.rel_humid_avg, f.rel_humid_max, f.rel_humid_min, f.wind_speed_avg, f.vapour_press,
       CAST(d.timestamp AS DATE) AS run_date
FROM cur_daily d
JOIN features f ON f.date = CAST(d.timestamp AS DATE) AND f.latitude = d.latitude AND f.longitude = d.longitude
WHERE d.longitude BETWEEN 19.0 AND 32.0 AND d.latitude BETWEEN 59.8 AND 70.1
  AND d.DailyMeanTemperature IS NOT NULL AND NOT isnan(d.DailyMeanTemperature)
  AND d.MinimumTemperature24h IS NOT NULL AND NOT isnan(d.MinimumTemperature24h)
  AND d.MaximumTemperature24h IS NOT NULL AND NOT isnan(d.MaximumTemperature24h)
  AND d.Precipitation24h IS NOT NULL AND NOT isnan(d.Precipitation24h)
  AND d.MaximumWind IS NOT NULL AND NOT isnan(d.MaximumWind)
  AND d.DailyGlobalRadiation IS NOT NULL AND NOT isnan(d.DailyGlobalRadiation)
  AND d.VolumetricSoilWaterLayer1 IS NOT NULL AND NOT isnan(d.VolumetricSoilWaterLayer1)
) WHERE run_date BETWEEN DATE '2024-05-10' AND DATE '2024-05-24'
