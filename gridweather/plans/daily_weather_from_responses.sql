-- The daily output computed from valid landed daily and hourly responses.
WITH r_d AS (
  SELECT r_d.*, c.params, c.product IS NOT NULL AS known,
         CASE WHEN r_d.body IS NOT NULL AND json_valid(r_d.body) AND json_type(r_d.body) = 'ARRAY' THEN r_d.body END AS arr
  FROM responses r_d LEFT JOIN product_catalog c ON c.product = r_d.product
), steps_d AS (
  SELECT response_id, unnest(CAST(json_extract(arr, '$[*]') AS JSON[])) AS step FROM r_d WHERE arr IS NOT NULL
), step_checks_d AS (
  SELECT s.response_id,
         bool_or(json_type(s.step) <> 'OBJECT') AS non_object,
         bool_or(json_extract_string(s.step, '$.utctime') IS NULL OR json_extract_string(s.step, '$.latlon') IS NULL
                 OR EXISTS (SELECT 1 FROM unnest(r_d.params) AS t(p) WHERE json_extract_string(s.step, '$."' || p || '"') IS NULL)) AS lacks,
         bool_or(NOT regexp_full_match(coalesce(json_extract_string(s.step, '$.utctime'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 OR TRY_CAST(json_extract_string(s.step, '$.utctime') AS TIMESTAMP) IS NULL) AS bad_time,
         bool_or(EXISTS (SELECT 1 FROM unnest(regexp_extract_all(json_extract_string(s.step, '$.latlon'), '[^\s,\[\]]+')) AS t(tok)
                         WHERE TRY_CAST(tok AS DOUBLE) IS NULL)) AS bad_coord
  FROM steps_d s JOIN r_d USING (response_id)
  GROUP BY s.response_id
), classified_d AS (
  SELECT r_d.*,
         CASE WHEN r_d.http_status <> 200 OR r_d.body IS NULL THEN 'http_status'
              WHEN NOT r_d.known THEN 'unknown_product'
              WHEN r_d.arr IS NULL OR coalesce(sc.non_object, false) THEN 'bad_json'
              WHEN coalesce(sc.lacks, false) THEN 'missing_field'
              WHEN coalesce(sc.bad_time, false) THEN 'bad_time'
              WHEN coalesce(sc.bad_coord, false) THEN 'bad_coordinate'
         END AS reason
  FROM r_d LEFT JOIN step_checks_d sc USING (response_id)
), valid_d AS (SELECT * FROM classified_d WHERE reason IS NULL AND product = 'daily'), vsteps_d AS (
  SELECT response_id, product, fetched_at, params, unnest(CAST(json_extract(arr, '$[*]') AS JSON[])) AS step,
         generate_subscripts(CAST(json_extract(arr, '$[*]') AS JSON[]), 1) - 1 AS step_index
  FROM valid_d
), psteps_d AS (
  SELECT *, CAST(json_extract_string(step, '$.utctime') AS TIMESTAMP) AS timestamp,
         list_transform(regexp_extract_all(json_extract_string(step, '$.latlon'), '[^\s,\[\]]+'), lambda x: TRY_CAST(x AS DOUBLE)) AS coords
  FROM vsteps_d
), arrays_d AS (
  SELECT response_id, fetched_at, timestamp, coords,
         list_transform(regexp_extract_all(json_extract_string(step, '$.DailyMeanTemperature'), '[^\s,\[\]]+'), lambda x: CASE WHEN isnan(TRY_CAST(x AS DOUBLE)) THEN NULL ELSE TRY_CAST(x AS DOUBLE) END) AS v_DailyMeanTemperature,
         list_transform(regexp_extract_all(json_extract_string(step, '$.MinimumTemperature24h'), '[^\s,\[\]]+'), lambda x: CASE WHEN isnan(TRY_CAST(x AS DOUBLE)) THEN NULL ELSE TRY_CAST(x AS DOUBLE) END) AS v_MinimumTemperature24h,
         list_transform(regexp_extract_all(json_extract_string(step, '$.MaximumTemperature24h'), '[^\s,\[\]]+'), lambda x: CASE WHEN isnan(TRY_CAST(x AS DOUBLE)) THEN NULL ELSE TRY_CAST(x AS DOUBLE) END) AS v_MaximumTemperature24h,
         list_transform(regexp_extract_all(json_extract_string(step, '$.Precipitation24h'), '[^\s,\[\]]+'), lambda x: CASE WHEN isnan(TRY_CAST(x AS DOUBLE)) THEN NULL ELSE TRY_CAST(x AS DOUBLE) END) AS v_Precipitation24h,
         list_transform(regexp_extract_all(json_extract_string(step, '$.MaximumWind'), '[^\s,\[\]]+'), lambda x: CASE WHEN isnan(TRY_CAST(x AS DOUBLE)) THEN NULL ELSE TRY_CAST(x AS DOUBLE) END) AS v_MaximumWind,
         list_transform(regexp_extract_all(json_extract_string(step, '$.DailyGlobalRadiation'), '[^\s,\[\]]+'), lambda x: CASE WHEN isnan(TRY_CAST(x AS DOUBLE)) THEN NULL ELSE TRY_CAST(x AS DOUBLE) END) AS v_DailyGlobalRadiation,
         list_transform(regexp_extract_all(json_extract_string(step, '$.VolumetricSoilWaterLayer1'), '[^\s,\[\]]+'), lambda x: CASE WHEN isnan(TRY_CAST(x AS DOUBLE)) THEN NULL ELSE TRY_CAST(x AS DOUBLE) END) AS v_VolumetricSoilWaterLayer1
  FROM psteps_d
), pts_d AS (
  SELECT timestamp, coords[2 * i + 1] AS latitude, coords[2 * i + 2] AS longitude, v_DailyMeanTemperature[i + 1] AS DailyMeanTemperature, v_MinimumTemperature24h[i + 1] AS MinimumTemperature24h, v_MaximumTemperature24h[i + 1] AS MaximumTemperature24h, v_Precipitation24h[i + 1] AS Precipitation24h, v_MaximumWind[i + 1] AS MaximumWind, v_DailyGlobalRadiation[i + 1] AS DailyGlobalRadiation, v_VolumetricSoilWaterLayer1[i + 1] AS VolumetricSoilWaterLayer1, response_id, fetched_at
  FROM (SELECT *, unnest(range(len(coords) // 2)) AS i FROM arrays_d)
), daily_landed AS (
  SELECT timestamp, latitude, longitude, DailyMeanTemperature, MinimumTemperature24h, MaximumTemperature24h, Precipitation24h, MaximumWind, DailyGlobalRadiation, VolumetricSoilWaterLayer1, response_id FROM pts_d
  QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY fetched_at DESC, response_id DESC) = 1
)
, r_h AS (
  SELECT r_h.*, c.params, c.product IS NOT NULL AS known,
         CASE WHEN r_h.body IS NOT NULL AND json_valid(r_h.body) AND json_type(r_h.body) = 'ARRAY' THEN r_h.body END AS arr
  FROM responses r_h LEFT JOIN product_catalog c ON c.product = r_h.product
), steps_h AS (
  SELECT response_id, unnest(CAST(json_extract(arr, '$[*]') AS JSON[])) AS step FROM r_h WHERE arr IS NOT NULL
), step_checks_h AS (
  SELECT s.response_id,
         bool_or(json_type(s.step) <> 'OBJECT') AS non_object,
         bool_or(json_extract_string(s.step, '$.utctime') IS NULL OR json_extract_string(s.step, '$.latlon') IS NULL
                 OR EXISTS (SELECT 1 FROM unnest(r_h.params) AS t(p) WHERE json_extract_string(s.step, '$."' || p || '"') IS NULL)) AS lacks,
         bool_or(NOT regexp_full_match(coalesce(json_extract_string(s.step, '$.utctime'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 OR TRY_CAST(json_extract_string(s.step, '$.utctime') AS TIMESTAMP) IS NULL) AS bad_time,
         bool_or(EXISTS (SELECT 1 FROM unnest(regexp_extract_all(json_extract_string(s.step, '$.latlon'), '[^\s,\[\]]+')) AS t(tok)
                         WHERE TRY_CAST(tok AS DOUBLE) IS NULL)) AS bad_coord
  FROM steps_h s JOIN r_h USING (response_id)
  GROUP BY s.response_id
), classified_h AS (
  SELECT r_h.*,
         CASE WHEN r_h.http_status <> 200 OR r_h.body IS NULL THEN 'http_status'
              WHEN NOT r_h.known THEN 'unknown_product'
              WHEN r_h.arr IS NULL OR coalesce(sc.non_object, false) THEN 'bad_json'
              WHEN coalesce(sc.lacks, false) THEN 'missing_field'
              WHEN coalesce(sc.bad_time, false) THEN 'bad_time'
              WHEN coalesce(sc.bad_coord, false) THEN 'bad_coordinate'
         END AS reason
  FROM r_h LEFT JOIN step_checks_h sc USING (response_id)
), valid_h AS (SELECT * FROM classified_h WHERE reason IS NULL AND product = 'hourly'), vsteps_h AS (
  SELECT response_id, product, fetched_at, params, unnest(CAST(json_extract(arr, '$[*]') AS JSON[])) AS step,
         generate_subscripts(CAST(json_extract(arr, '$[*]') AS JSON[]), 1) - 1 AS step_index
  FROM valid_h
), psteps_h AS (
  SELECT *, CAST(json_extract_string(step, '$.utctime') AS TIMESTAMP) AS timestamp,
         list_transform(regexp_extract_all(json_extract_string(step, '$.latlon'), '[^\s,\[\]]+'), lambda x: TRY_CAST(x AS DOUBLE)) AS coords
  FROM vsteps_h
), arrays_h AS (
  SELECT response_id, fetched_at, timestamp, coords,
         list_transform(regexp_extract_all(json_extract_string(step, '$.Precipitation1h'), '[^\s,\[\]]+'), lambda x: CASE WHEN isnan(TRY_CAST(x AS DOUBLE)) THEN NULL ELSE TRY_CAST(x AS DOUBLE) END) AS v_Precipitation1h,
         list_transform(regexp_extract_all(json_extract_string(step, '$.Humidity'), '[^\s,\[\]]+'), lambda x: CASE WHEN isnan(TRY_CAST(x AS DOUBLE)) THEN NULL ELSE TRY_CAST(x AS DOUBLE) END) AS v_Humidity,
         list_transform(regexp_extract_all(json_extract_string(step, '$.WindSpeedMS'), '[^\s,\[\]]+'), lambda x: CASE WHEN isnan(TRY_CAST(x AS DOUBLE)) THEN NULL ELSE TRY_CAST(x AS DOUBLE) END) AS v_WindSpeedMS,
         list_transform(regexp_extract_all(json_extract_string(step, '$.Temperature'), '[^\s,\[\]]+'), lambda x: CASE WHEN isnan(TRY_CAST(x AS DOUBLE)) THEN NULL ELSE TRY_CAST(x AS DOUBLE) END) AS v_Temperature
  FROM psteps_h
), pts_h AS (
  SELECT timestamp, coords[2 * i + 1] AS latitude, coords[2 * i + 2] AS longitude, v_Precipitation1h[i + 1] AS Precipitation1h, v_Humidity[i + 1] AS Humidity, v_WindSpeedMS[i + 1] AS WindSpeedMS, v_Temperature[i + 1] AS Temperature, response_id, fetched_at
  FROM (SELECT *, unnest(range(len(coords) // 2)) AS i FROM arrays_h)
), hourly_landed AS (
  SELECT timestamp, latitude, longitude, Precipitation1h, Humidity, WindSpeedMS, Temperature, response_id FROM pts_h
  QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY fetched_at DESC, response_id DESC) = 1
)
, features AS (
  SELECT CAST(timestamp AS DATE) AS date, latitude, longitude,
         round_even(avg(Humidity), 1) AS rel_humid_avg, max(Humidity) AS rel_humid_max, min(Humidity) AS rel_humid_min,
         round_even(avg(WindSpeedMS), 1) AS wind_speed_avg, round_even(avg(0.6108 * exp((17.27 * Temperature) / (Temperature + 237.3)) * (Humidity / 100.0) * 10), 1) AS vapour_press
  FROM hourly_landed
  WHERE Precipitation1h IS NOT NULL AND NOT isnan(Precipitation1h) AND Humidity IS NOT NULL AND NOT isnan(Humidity) AND WindSpeedMS IS NOT NULL AND NOT isnan(WindSpeedMS) AND Temperature IS NOT NULL AND NOT isnan(Temperature)
  GROUP BY 1, 2, 3
)
SELECT d.timestamp, d.latitude, d.longitude, d.DailyMeanTemperature, d.MinimumTemperature24h, d.MaximumTemperature24h, d.Precipitation24h, d.MaximumWind, d.DailyGlobalRadiation, d.VolumetricSoilWaterLayer1,
       f.rel_humid_avg, f.rel_humid_max, f.rel_humid_min, f.wind_speed_avg, f.vapour_press, CAST(d.timestamp AS DATE) AS run_date
FROM daily_landed d
JOIN features f ON f.date = CAST(d.timestamp AS DATE) AND f.latitude = d.latitude AND f.longitude = d.longitude
WHERE d.longitude BETWEEN 19.0 AND 32.0 AND d.latitude BETWEEN 59.8 AND 70.1
  AND d.DailyMeanTemperature IS NOT NULL AND NOT isnan(d.DailyMeanTemperature) AND d.MinimumTemperature24h IS NOT NULL AND NOT isnan(d.MinimumTemperature24h) AND d.MaximumTemperature24h IS NOT NULL AND NOT isnan(d.MaximumTemperature24h) AND d.Precipitation24h IS NOT NULL AND NOT isnan(d.Precipitation24h) AND d.MaximumWind IS NOT NULL AND NOT isnan(d.MaximumWind) AND d.DailyGlobalRadiation IS NOT NULL AND NOT isnan(d.DailyGlobalRadiation) AND d.VolumetricSoilWaterLayer1 IS NOT NULL AND NOT isnan(d.VolumetricSoilWaterLayer1)
