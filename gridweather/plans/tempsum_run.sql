-- Effective temperature sum output: current in-region rows with a present sum.
SELECT timestamp, latitude, longitude, EffectiveTemperatureSum, CAST(timestamp AS DATE) AS run_date
FROM (
  SELECT * FROM obs_tempsum
  QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1
)
WHERE longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1
  AND EffectiveTemperatureSum IS NOT NULL AND NOT isnan(EffectiveTemperatureSum)
