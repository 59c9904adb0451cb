-- Current hourly samples per day dropped by the completeness rule, by measure.
SELECT CAST(timestamp AS DATE) AS date, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT ((Precipitation1h IS NOT NULL AND NOT isnan(Precipitation1h)) AND (Humidity IS NOT NULL AND NOT isnan(Humidity)) AND (WindSpeedMS IS NOT NULL AND NOT isnan(WindSpeedMS)) AND (Temperature IS NOT NULL AND NOT isnan(Temperature)))) AS n_dropped,
       count(*) FILTER (WHERE NOT (Precipitation1h IS NOT NULL AND NOT isnan(Precipitation1h))) AS missing_precipitation,
       count(*) FILTER (WHERE NOT (Humidity IS NOT NULL AND NOT isnan(Humidity))) AS missing_humidity,
       count(*) FILTER (WHERE NOT (WindSpeedMS IS NOT NULL AND NOT isnan(WindSpeedMS))) AS missing_wind,
       count(*) FILTER (WHERE NOT (Temperature IS NOT NULL AND NOT isnan(Temperature))) AS missing_temperature
FROM (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1) GROUP BY 1
