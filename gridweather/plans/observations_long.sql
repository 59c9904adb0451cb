-- All products as one long table of current values, one row per catalog parameter.
SELECT * FROM (SELECT NULL::VARCHAR AS product, NULL::TIMESTAMP AS timestamp, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude, NULL::VARCHAR AS parameter, NULL::DOUBLE AS value WHERE false
  UNION ALL SELECT 'daily', timestamp, latitude, longitude, 'DailyMeanTemperature', CASE WHEN isnan(DailyMeanTemperature) THEN NULL ELSE DailyMeanTemperature END FROM (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  UNION ALL SELECT 'daily', timestamp, latitude, longitude, 'MinimumTemperature24h', CASE WHEN isnan(MinimumTemperature24h) THEN NULL ELSE MinimumTemperature24h END FROM (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  UNION ALL SELECT 'daily', timestamp, latitude, longitude, 'MaximumTemperature24h', CASE WHEN isnan(MaximumTemperature24h) THEN NULL ELSE MaximumTemperature24h END FROM (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  UNION ALL SELECT 'daily', timestamp, latitude, longitude, 'Precipitation24h', CASE WHEN isnan(Precipitation24h) THEN NULL ELSE Precipitation24h END FROM (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  UNION ALL SELECT 'daily', timestamp, latitude, longitude, 'MaximumWind', CASE WHEN isnan(MaximumWind) THEN NULL ELSE MaximumWind END FROM (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  UNION ALL SELECT 'daily', timestamp, latitude, longitude, 'DailyGlobalRadiation', CASE WHEN isnan(DailyGlobalRadiation) THEN NULL ELSE DailyGlobalRadiation END FROM (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  UNION ALL SELECT 'daily', timestamp, latitude, longitude, 'VolumetricSoilWaterLayer1', CASE WHEN isnan(VolumetricSoilWaterLayer1) THEN NULL ELSE VolumetricSoilWaterLayer1 END FROM (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  UNION ALL SELECT 'kasvukausi', timestamp, latitude, longitude, 'EffectiveTemperatureSum', CASE WHEN isnan(EffectiveTemperatureSum) THEN NULL ELSE EffectiveTemperatureSum END FROM (SELECT * FROM obs_tempsum QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  UNION ALL SELECT 'synop', timestamp, latitude, longitude, 'Temperature', CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END FROM (SELECT * FROM obs_synop QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  UNION ALL SELECT 'synop', timestamp, latitude, longitude, 'WindSpeedMS', CASE WHEN isnan(WindSpeedMS) THEN NULL ELSE WindSpeedMS END FROM (SELECT * FROM obs_synop QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  UNION ALL SELECT 'synop', timestamp, latitude, longitude, 'Humidity', CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END FROM (SELECT * FROM obs_synop QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  UNION ALL SELECT 'hourly', timestamp, latitude, longitude, 'Precipitation1h', CASE WHEN isnan(Precipitation1h) THEN NULL ELSE Precipitation1h END FROM (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  UNION ALL SELECT 'hourly', timestamp, latitude, longitude, 'Humidity', CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END FROM (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  UNION ALL SELECT 'hourly', timestamp, latitude, longitude, 'WindSpeedMS', CASE WHEN isnan(WindSpeedMS) THEN NULL ELSE WindSpeedMS END FROM (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  UNION ALL SELECT 'hourly', timestamp, latitude, longitude, 'Temperature', CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END FROM (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  UNION ALL SELECT 'snow', timestamp, latitude, longitude, 'WaterEquivalentOfSnow', CASE WHEN isnan(WaterEquivalentOfSnow) THEN NULL ELSE WaterEquivalentOfSnow END FROM (SELECT * FROM obs_snow QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
)
