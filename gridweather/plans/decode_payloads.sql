-- Valid responses decoded to one value per step, point and catalog parameter.
WITH r AS (
  SELECT r.*, c.params, c.product IS NOT NULL AS known,
         CASE WHEN r.body IS NOT NULL AND json_valid(r.body) AND json_type(r.body) = 'ARRAY' THEN r.body END AS arr
  FROM responses r LEFT JOIN product_catalog c ON c.product = r.product
), steps AS (
  SELECT response_id, unnest(CAST(json_extract(arr, '$[*]') AS JSON[])) AS step FROM r WHERE arr IS NOT NULL
), step_checks AS (
  SELECT s.response_id,
         bool_or(json_type(s.step) <> 'OBJECT') AS non_object,
         bool_or(json_extract_string(s.step, '$.utctime') IS NULL OR json_extract_string(s.step, '$.latlon') IS NULL
                 OR EXISTS (SELECT 1 FROM unnest(r.params) AS t(p) WHERE json_extract_string(s.step, '$."' || p || '"') IS NULL)) AS lacks,
         bool_or(NOT regexp_full_match(coalesce(json_extract_string(s.step, '$.utctime'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 OR TRY_CAST(json_extract_string(s.step, '$.utctime') AS TIMESTAMP) IS NULL) AS bad_time,
         bool_or(EXISTS (SELECT 1 FROM unnest(regexp_extract_all(json_extract_string(s.step, '$.latlon'), '[^\s,\[\]]+')) AS t(tok)
                         WHERE TRY_CAST(tok AS DOUBLE) IS NULL)) AS bad_coord
  FROM steps s JOIN r USING (response_id)
  GROUP BY s.response_id
), classified AS (
  SELECT r.*,
         CASE WHEN r.http_status <> 200 OR r.body IS NULL THEN 'http_status'
              WHEN NOT r.known THEN 'unknown_product'
              WHEN r.arr IS NULL OR coalesce(sc.non_object, false) THEN 'bad_json'
              WHEN coalesce(sc.lacks, false) THEN 'missing_field'
              WHEN coalesce(sc.bad_time, false) THEN 'bad_time'
              WHEN coalesce(sc.bad_coord, false) THEN 'bad_coordinate'
         END AS reason
  FROM r LEFT JOIN step_checks sc USING (response_id)
), valid AS (SELECT * FROM classified WHERE reason IS NULL), vsteps AS (
  SELECT response_id, product, fetched_at, params, unnest(CAST(json_extract(arr, '$[*]') AS JSON[])) AS step,
         generate_subscripts(CAST(json_extract(arr, '$[*]') AS JSON[]), 1) - 1 AS step_index
  FROM valid
), psteps AS (
  SELECT *, CAST(json_extract_string(step, '$.utctime') AS TIMESTAMP) AS timestamp,
         list_transform(regexp_extract_all(json_extract_string(step, '$.latlon'), '[^\s,\[\]]+'), lambda x: TRY_CAST(x AS DOUBLE)) AS coords
  FROM vsteps
), pp AS (
  SELECT response_id, product, step_index, timestamp, coords, unnest(params) AS parameter, step FROM psteps
), pv AS (
  SELECT *, list_transform(regexp_extract_all(json_extract_string(step, '$."' || parameter || '"'), '[^\s,\[\]]+'), lambda x: CASE WHEN isnan(TRY_CAST(x AS DOUBLE)) THEN NULL ELSE TRY_CAST(x AS DOUBLE) END) AS vals FROM pp
)
SELECT response_id, product, CAST(step_index AS INTEGER) AS step_index, timestamp, CAST(i AS INTEGER) AS point_index,
       coords[2 * i + 1] AS latitude, coords[2 * i + 2] AS longitude, parameter, vals[i + 1] AS value
FROM (SELECT *, unnest(range(len(coords) // 2)) AS i FROM pv)
