-- Partial aggregates per landing batch, date and point over all complete rows (repeats included).
SELECT run_date, CAST(timestamp AS DATE) AS date, latitude, longitude,
       min(Humidity) AS rel_humid_min, max(Humidity) AS rel_humid_max, sum(Humidity) AS rel_humid_sum,
       count(Humidity) AS rel_humid_count, sum(WindSpeedMS) AS wind_speed_sum, count(WindSpeedMS) AS wind_speed_count,
       sum(0.6108 * exp((17.27 * Temperature) / (Temperature + 237.3)) * (Humidity / 100.0) * 10) AS vapour_press_sum, count(0.6108 * exp((17.27 * Temperature) / (Temperature + 237.3)) * (Humidity / 100.0) * 10) AS vapour_press_count
FROM obs_hourly
WHERE Precipitation1h IS NOT NULL AND NOT isnan(Precipitation1h) AND Humidity IS NOT NULL AND NOT isnan(Humidity) AND WindSpeedMS IS NOT NULL AND NOT isnan(WindSpeedMS) AND Temperature IS NOT NULL AND NOT isnan(Temperature)
GROUP BY 1, 2, 3, 4
