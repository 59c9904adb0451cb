WITH cur AS (
  SELECT * FROM obs_daily
  WHERE longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1
  QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1
), met AS (
  SELECT latitude, longitude, CAST(timestamp AS DATE) AS date,
         bool_and(coalesce(NOT isnan(MinimumTemperature24h) AND MinimumTemperature24h < 0, false)) AS frost,
         bool_and(coalesce(NOT isnan(MaximumTemperature24h) AND MaximumTemperature24h > 25, false)) AS heat,
         bool_and(coalesce(NOT isnan(Precipitation24h) AND Precipitation24h < 1, false)) AS dry
  FROM cur GROUP BY ALL
), days AS (
  SELECT latitude, longitude, date, 'frost' AS kind FROM met WHERE frost
  UNION ALL SELECT latitude, longitude, date, 'heat' FROM met WHERE heat
  UNION ALL SELECT latitude, longitude, date, 'dry' FROM met WHERE dry
), starts AS (
  SELECT *, coalesce(date - lag(date) OVER w <> 1, true) AS begins FROM days
  WINDOW w AS (PARTITION BY latitude, longitude, kind ORDER BY date)
), numbered AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY latitude, longitude, kind ORDER BY date) AS spell FROM starts
)
SELECT latitude, longitude, kind, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days
FROM numbered GROUP BY latitude, longitude, kind, spell
