-- Mean temperature, humidity and wind per point and UTC hour of day.
SELECT latitude, longitude, CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS n_samples,
       avg(CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END) AS temp_mean, avg(CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END) AS humid_mean, avg(CASE WHEN isnan(WindSpeedMS) THEN NULL ELSE WindSpeedMS END) AS wind_mean
FROM (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1) GROUP BY 1, 2, 3
