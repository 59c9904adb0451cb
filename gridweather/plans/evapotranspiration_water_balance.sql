-- Reference evapotranspiration of each point and day, and the running balance of precipitation against it.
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
         avg(Humidity) AS rel_humid_avg, max(Humidity) AS rel_humid_max, min(Humidity) AS rel_humid_min,
         avg(WindSpeedMS) AS wind_speed_avg, avg(vp) AS vapour_press
  FROM complete GROUP BY date, latitude, longitude
), day AS (
  SELECT d.timestamp, d.latitude, d.longitude, d.Precipitation24h, d.MinimumTemperature24h AS n, d.MaximumTemperature24h AS x,
         (d.MinimumTemperature24h + d.MaximumTemperature24h) / 2 AS t, d.DailyGlobalRadiation AS r, 0.748 * f.wind_speed_avg AS u, f.vapour_press / 10 AS a,
         radians(d.latitude) AS p, 2 * pi() * dayofyear(d.timestamp) / 365 AS y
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
), sun AS (
  SELECT *, 0.409 * sin(y - 1.39) AS dec, acos(greatest(-1, least(1, -tan(p) * tan(0.409 * sin(y - 1.39))))) AS w,
         0.6108 * exp(17.27 * n / (n + 237.3)) AS en, 0.6108 * exp(17.27 * x / (x + 237.3)) AS ex, 4098 * 0.6108 * exp(17.27 * t / (t + 237.3)) / (t + 237.3) ** 2 AS slope
  FROM day
), net AS (
  SELECT *, 0.77 * r - 4.903e-9 * ((n + 273.16) ** 4 + (x + 273.16) ** 4) / 2 * (0.34 - 0.14 * sqrt(a))
            * (1.35 * least(r / (0.75 * 37.586 * (1 + 0.033 * cos(y)) * (w * sin(p) * sin(dec) + cos(p) * cos(dec) * sin(w))), 1) - 0.35) AS q
  FROM sun
), et AS (
  SELECT *, (0.408 * slope * q + 0.0674 * 900 / (t + 273) * u * ((en + ex) / 2 - a)) / (slope + 0.0674 * (1 + 0.34 * u)) AS v FROM net
), good AS (
  SELECT *, CASE WHEN isfinite(v) THEN v END AS et0 FROM et
)
SELECT timestamp, latitude, longitude, Precipitation24h, et0,
       sum(Precipitation24h - et0) OVER (PARTITION BY latitude, longitude ORDER BY timestamp) AS water_balance
FROM good
