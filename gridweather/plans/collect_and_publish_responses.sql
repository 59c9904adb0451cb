-- Rows of each published output and date, from valid responses with the latest fetch winning.
WITH r AS (
  SELECT r.*, c.params,
         CASE WHEN json_valid(r.body) AND json_type(r.body) = 'ARRAY' THEN CAST(json_extract(r.body, '$[*]') AS JSON[]) END AS steps
  FROM responses r JOIN product_catalog c USING (product)
  WHERE http_status = 200 AND body IS NOT NULL
), step AS (
  SELECT response_id, product, fetched_at, params, unnest(steps) AS step FROM r
), checked AS (
  SELECT *, json_extract_string(step, '$.utctime') AS utctime,
         regexp_extract_all(json_extract_string(step, '$.latlon'), '[^\s,\[\]]+') AS coords,
         list_transform(params, lambda p: regexp_extract_all(json_extract_string(step, '$."' || p || '"'), '[^\s,\[\]]+')) AS packed
  FROM step
), ok AS (
  SELECT *, coalesce(regexp_full_match(utctime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(utctime AS TIMESTAMP) IS NOT NULL
              AND json_type(step) = 'OBJECT' AND json_extract_string(step, '$.latlon') IS NOT NULL
              AND len(list_filter(params, lambda p: json_extract_string(step, '$."' || p || '"') IS NULL)) = 0
              AND len(list_filter(coords, lambda x: TRY_CAST(x AS DOUBLE) IS NULL)) = 0, false) AS fine
  FROM checked
), point AS (
  SELECT response_id, product, fetched_at, CAST(utctime AS TIMESTAMP) AS timestamp, coords, packed, unnest(range(len(coords) // 2)) AS i
  FROM ok WHERE response_id NOT IN (SELECT response_id FROM ok WHERE NOT fine)
), current AS (
  SELECT product, timestamp, CAST(timestamp AS DATE) AS date, CAST(coords[2 * i + 1] AS DOUBLE) AS latitude, CAST(coords[2 * i + 2] AS DOUBLE) AS longitude,
         len(list_filter(packed, lambda v: coalesce(isnan(TRY_CAST(v[i + 1] AS DOUBLE)), true))) = 0 AS complete
  FROM point
  QUALIFY row_number() OVER (PARTITION BY product, timestamp, latitude, longitude ORDER BY fetched_at DESC, response_id DESC) = 1
), output AS (
  SELECT CASE product WHEN 'synop' THEN '3h' WHEN 'kasvukausi' THEN 'tempsum' ELSE product END AS label, date AS run_date
  FROM current c
  WHERE complete AND product <> 'hourly' AND longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1
    AND (product <> 'daily' OR EXISTS (
      SELECT 1 FROM current h
      WHERE h.product = 'hourly' AND h.complete AND h.date = c.date AND h.latitude = c.latitude AND h.longitude = c.longitude))
)
SELECT label, run_date, 'weather_history/daily-automated/' || label || '-' || strftime(run_date, '%Y-%m-%d') || '.csv' AS path, count(*) AS row_count
FROM output GROUP BY ALL
