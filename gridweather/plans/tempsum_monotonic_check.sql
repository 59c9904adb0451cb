-- Present effective temperature sums lower than the point's previous present value.
WITH s AS (
  SELECT latitude, longitude,
         lag(timestamp) OVER (PARTITION BY latitude, longitude ORDER BY timestamp) AS prev_timestamp,
         lag(EffectiveTemperatureSum) OVER (PARTITION BY latitude, longitude ORDER BY timestamp) AS prev_value,
         timestamp, EffectiveTemperatureSum AS value
  FROM (SELECT * FROM obs_tempsum QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1) WHERE (EffectiveTemperatureSum IS NOT NULL AND NOT isnan(EffectiveTemperatureSum))
)
SELECT *, prev_value - value AS "drop" FROM s WHERE prev_value > value
