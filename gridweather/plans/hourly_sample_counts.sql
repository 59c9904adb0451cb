-- Samples, complete samples and missing hours per point and day.
SELECT CAST(timestamp AS DATE) AS date, latitude, longitude, count(*) AS n_samples,
       count(*) FILTER (WHERE Precipitation1h IS NOT NULL AND NOT isnan(Precipitation1h) AND Humidity IS NOT NULL AND NOT isnan(Humidity) AND WindSpeedMS IS NOT NULL AND NOT isnan(WindSpeedMS) AND Temperature IS NOT NULL AND NOT isnan(Temperature)) AS n_complete,
       24 - count(DISTINCT hour(timestamp)) AS n_missing_hours
FROM (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
GROUP BY 1, 2, 3
