-- Exact repeats and repeated samples per table and run date.
SELECT 'obs_hourly' AS table_name, run_date, count(*) AS n_rows,
       count(*) - count(DISTINCT (obs_id, timestamp, latitude, longitude, Precipitation1h, Humidity, WindSpeedMS, Temperature, run_date, landed_at)) AS exact_repeats,
       count(*) - count(DISTINCT (timestamp, latitude, longitude)) AS key_repeats
FROM obs_hourly GROUP BY run_date
UNION ALL
SELECT 'obs_synop', run_date, count(*),
       count(*) - count(DISTINCT (obs_id, timestamp, latitude, longitude, Temperature, WindSpeedMS, Humidity, run_date, landed_at)),
       count(*) - count(DISTINCT (timestamp, latitude, longitude))
FROM obs_synop GROUP BY run_date
UNION ALL
SELECT 'obs_daily', run_date, count(*),
       count(*) - count(DISTINCT (obs_id, timestamp, latitude, longitude, DailyMeanTemperature, MinimumTemperature24h, MaximumTemperature24h, Precipitation24h, MaximumWind, DailyGlobalRadiation, VolumetricSoilWaterLayer1, run_date, landed_at)),
       count(*) - count(DISTINCT (timestamp, latitude, longitude))
FROM obs_daily GROUP BY run_date
UNION ALL
SELECT 'obs_tempsum', run_date, count(*),
       count(*) - count(DISTINCT (obs_id, timestamp, latitude, longitude, EffectiveTemperatureSum, run_date, landed_at)),
       count(*) - count(DISTINCT (timestamp, latitude, longitude))
FROM obs_tempsum GROUP BY run_date
UNION ALL
SELECT 'obs_snow', run_date, count(*),
       count(*) - count(DISTINCT (obs_id, timestamp, latitude, longitude, WaterEquivalentOfSnow, run_date, landed_at)),
       count(*) - count(DISTINCT (timestamp, latitude, longitude))
FROM obs_snow GROUP BY run_date
