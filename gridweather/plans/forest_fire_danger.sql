-- Drying of noon air summed up since the last day with 3 mm of rain.
WITH noon AS (
  SELECT CAST(timestamp AS DATE) AS date, latitude, longitude, Temperature AS t, Humidity AS h,
         ln(Humidity / 100) + 17.27 * Temperature / (Temperature + 237.3) AS g
  FROM (SELECT * FROM obs_synop QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  WHERE CAST(timestamp AS TIME) = TIME '12:00:00' AND isfinite(Temperature) AND isfinite(Humidity) AND Humidity > 0
    AND longitude BETWEEN 19.0 AND 32.0 AND latitude BETWEEN 59.8 AND 70.1
), dry AS (
  SELECT *, CASE WHEN t <= 0 OR h >= 100 THEN 0 ELSE t * (t - 237.3 * g / (17.27 - g)) END AS drying FROM noon
), rain AS (
  SELECT DISTINCT CAST(timestamp AS DATE) AS date, latitude, longitude
  FROM (SELECT * FROM obs_daily QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
  WHERE Precipitation24h >= 3 AND NOT isnan(Precipitation24h)
), last AS (
  SELECT d.date, d.latitude, d.longitude, max(r.date) AS wet
  FROM dry d LEFT JOIN rain r ON r.latitude = d.latitude AND r.longitude = d.longitude AND r.date <= d.date
  GROUP BY ALL
)
SELECT l.date, l.latitude, l.longitude, coalesce(sum(d.drying), 0.0) AS fire_index
FROM last l LEFT JOIN dry d ON d.latitude = l.latitude AND d.longitude = l.longitude AND d.date <= l.date AND d.date > coalesce(l.wet, DATE '0001-01-01')
GROUP BY ALL
