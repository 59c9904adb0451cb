-- Daily features from complete current hourly samples.
SELECT CAST(timestamp AS DATE) AS date, latitude, longitude,
       round_even(avg(Humidity), 1) AS rel_humid_avg, max(Humidity) AS rel_humid_max, min(Humidity) AS rel_humid_min,
       round_even(avg(WindSpeedMS), 1) AS wind_speed_avg, round_even(avg(0.6108 * exp((17.27 * Temperature) / (Temperature + 237.3)) * (Humidity / 100.0) * 10), 1) AS vapour_press
FROM (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
WHERE Precipitation1h IS NOT NULL AND NOT isnan(Precipitation1h) AND Humidity IS NOT NULL AND NOT isnan(Humidity) AND WindSpeedMS IS NOT NULL AND NOT isnan(WindSpeedMS) AND Temperature IS NOT NULL AND NOT isnan(Temperature)
GROUP BY 1, 2, 3
