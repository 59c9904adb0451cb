-- Snow-covered in-region points per date grouped into connected areas (|dlat| <= 0.02, |dlon| <= 0.03).
WITH RECURSIVE snowy AS (
  SELECT CAST(timestamp AS DATE) AS date, latitude, longitude, WaterEquivalentOfSnow AS swe
  FROM (SELECT * FROM obs_snow
        QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  WHERE longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1
    AND WaterEquivalentOfSnow IS NOT NULL AND NOT isnan(WaterEquivalentOfSnow) AND WaterEquivalentOfSnow > 0
), edges AS (
  SELECT a.date, a.latitude AS a_lat, a.longitude AS a_lon, b.latitude AS b_lat, b.longitude AS b_lon
  FROM snowy a JOIN snowy b ON a.date = b.date AND abs(a.latitude - b.latitude) <= 0.02 AND abs(a.longitude - b.longitude) <= 0.03
), reach(date, lat, lon, r_lat, r_lon) AS (
  SELECT date, latitude, longitude, latitude, longitude FROM snowy
  UNION
  SELECT r.date, r.lat, r.lon, e.b_lat, e.b_lon FROM reach r JOIN edges e ON e.date = r.date AND e.a_lat = r.r_lat AND e.a_lon = r.r_lon
), lab AS (
  SELECT date, lat, lon, min(r_lat) AS area_lat FROM reach GROUP BY 1, 2, 3
), lab2 AS (
  SELECT l.date, l.lat, l.lon, l.area_lat, min(r.r_lon) AS area_lon
  FROM lab l JOIN reach r ON r.date = l.date AND r.lat = l.lat AND r.lon = l.lon AND r.r_lat = l.area_lat
  GROUP BY 1, 2, 3, 4
), areas AS (
  SELECT l.date, l.area_lat, l.area_lon, count(*) AS area_points, sum(s.swe) AS area_swe
  FROM lab2 l JOIN snowy s ON s.date = l.date AND s.latitude = l.lat AND s.longitude = l.lon
  GROUP BY 1, 2, 3
)
SELECT l.date, l.lat AS latitude, l.lon AS longitude, l.area_lat, l.area_lon, a.area_points, a.area_swe
FROM lab2 l JOIN areas a USING (date, area_lat, area_lon)
