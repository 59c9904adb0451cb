-- Ten warmest and ten coldest in-region points per date.
WITH c AS (SELECT *, CAST(timestamp AS DATE) AS date FROM (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1) WHERE longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1),
r AS (
  SELECT date, 'warmest' AS kind, latitude, longitude, MaximumTemperature24h AS value,
         row_number() OVER (PARTITION BY date ORDER BY MaximumTemperature24h DESC, latitude, longitude) AS rank
  FROM c WHERE (MaximumTemperature24h IS NOT NULL AND NOT isnan(MaximumTemperature24h))
  UNION ALL
  SELECT date, 'coldest', latitude, longitude, MinimumTemperature24h,
         row_number() OVER (PARTITION BY date ORDER BY MinimumTemperature24h, latitude, longitude)
  FROM c WHERE (MinimumTemperature24h IS NOT NULL AND NOT isnan(MinimumTemperature24h))
)
SELECT date, kind, CAST(rank AS INTEGER) AS rank, latitude, longitude, value FROM r WHERE rank <= 10
