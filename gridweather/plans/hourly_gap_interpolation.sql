-- Whole hours inside gaps of at most 3 hours between present temperatures, filled linearly.
WITH c AS (SELECT latitude, longitude, timestamp AS h0, Temperature AS t0 FROM (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1) WHERE (Temperature IS NOT NULL AND NOT isnan(Temperature))),
p AS (
  SELECT *, lead(h0) OVER (PARTITION BY latitude, longitude ORDER BY h0) AS h1,
            lead(t0) OVER (PARTITION BY latitude, longitude ORDER BY h0) AS t1 FROM c
), g AS (
  SELECT *, unnest(generate_series(date_trunc('hour', h0) + INTERVAL 1 HOUR, h1 - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS timestamp
  FROM p WHERE epoch(h1) - epoch(h0) <= 3 * 3600
)
SELECT latitude, longitude, timestamp,
       t0 + (t1 - t0) * (epoch(timestamp) - epoch(h0)) / (epoch(h1) - epoch(h0)) AS filled,
       CAST(floor((epoch(h1) - epoch(h0)) / 3600) AS INTEGER) - 1 AS gap_hours
FROM g
