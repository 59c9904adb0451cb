-- Present values outside their physical range in the current rows of each table.
WITH h AS (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1), s AS (SELECT * FROM obs_synop QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1), d AS (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1), t AS (SELECT * FROM obs_tempsum QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1), n AS (SELECT * FROM obs_snow QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1),
long AS (
  SELECT 'obs_hourly' AS "table", obs_id, timestamp, latitude, longitude, k AS parameter, v AS value
  FROM h, (VALUES ('Precipitation1h'), ('Humidity'), ('WindSpeedMS'), ('Temperature')) p(k),
       LATERAL (SELECT CASE k WHEN 'Precipitation1h' THEN h.Precipitation1h WHEN 'Humidity' THEN h.Humidity WHEN 'WindSpeedMS' THEN h.WindSpeedMS ELSE h.Temperature END AS v)
  UNION ALL
  SELECT 'obs_synop', obs_id, timestamp, latitude, longitude, k, v
  FROM s, (VALUES ('Temperature'), ('WindSpeedMS'), ('Humidity')) p(k),
       LATERAL (SELECT CASE k WHEN 'Temperature' THEN s.Temperature WHEN 'WindSpeedMS' THEN s.WindSpeedMS ELSE s.Humidity END AS v)
  UNION ALL
  SELECT 'obs_daily', obs_id, timestamp, latitude, longitude, k, v
  FROM d, (VALUES ('DailyMeanTemperature'), ('MinimumTemperature24h'), ('MaximumTemperature24h'), ('Precipitation24h'), ('MaximumWind'), ('DailyGlobalRadiation'), ('VolumetricSoilWaterLayer1')) p(k),
       LATERAL (SELECT CASE k WHEN 'DailyMeanTemperature' THEN d.DailyMeanTemperature WHEN 'MinimumTemperature24h' THEN d.MinimumTemperature24h
                WHEN 'MaximumTemperature24h' THEN d.MaximumTemperature24h WHEN 'Precipitation24h' THEN d.Precipitation24h
                WHEN 'MaximumWind' THEN d.MaximumWind WHEN 'DailyGlobalRadiation' THEN d.DailyGlobalRadiation ELSE d.VolumetricSoilWaterLayer1 END AS v)
  UNION ALL
  SELECT 'obs_tempsum', obs_id, timestamp, latitude, longitude, 'EffectiveTemperatureSum', EffectiveTemperatureSum FROM t
  UNION ALL
  SELECT 'obs_snow', obs_id, timestamp, latitude, longitude, 'WaterEquivalentOfSnow', WaterEquivalentOfSnow FROM n
)
SELECT * FROM long
WHERE value IS NOT NULL AND NOT isnan(value) AND (isinf(value) OR CASE
  WHEN parameter = 'Humidity' THEN value < 0 OR value > 100
  WHEN parameter IN ('Temperature', 'DailyMeanTemperature', 'MinimumTemperature24h', 'MaximumTemperature24h') THEN value < -60 OR value > 45
  WHEN parameter = 'VolumetricSoilWaterLayer1' THEN value < 0 OR value > 1
  ELSE value < 0 END)
