-- Time steps of successful, parseable responses with their timestamps and slice check.
WITH ok AS (
  SELECT * FROM responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND NOT EXISTS (SELECT 1 FROM unnest(CAST(json_extract(body, '$[*]') AS JSON[])) t(e) WHERE json_type(e) <> 'OBJECT')
), s AS (
  SELECT response_id, slice_start, slice_end, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS step,
         generate_subscripts(CAST(json_extract(body, '$[*]') AS JSON[]), 1) - 1 AS step_index
  FROM ok
), t AS (
  SELECT *, json_extract_string(step, '$.utctime') AS utctime FROM s
), p AS (
  SELECT *, CASE WHEN regexp_full_match(coalesce(utctime, ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN TRY_CAST(utctime AS TIMESTAMP) END AS ts FROM t
)
SELECT response_id, CAST(step_index AS INTEGER) AS step_index, utctime, ts AS timestamp,
       CAST(len(json_keys(step)) AS INTEGER) AS n_fields,
       CASE WHEN ts IS NOT NULL THEN ts BETWEEN slice_start AND slice_end END AS in_slice
FROM p
