-- Snow water equivalent output: current in-region rows with a present value (zero kept).
SELECT timestamp, latitude, longitude, WaterEquivalentOfSnow, CAST(timestamp AS DATE) AS run_date
FROM (
  SELECT * FROM obs_snow
  QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1
)
WHERE longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1
  AND WaterEquivalentOfSnow IS NOT NULL AND NOT isnan(WaterEquivalentOfSnow)
