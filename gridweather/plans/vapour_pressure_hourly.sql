-- Vapour pressure of every current hourly row; NULL when an input is missing.
SELECT timestamp, latitude, longitude,
       CASE WHEN Temperature IS NULL OR isnan(Temperature) OR Humidity IS NULL OR isnan(Humidity) OR Temperature = -237.3 THEN NULL
            ELSE 0.6108 * exp((17.27 * Temperature) / (Temperature + 237.3)) * (Humidity / 100.0) * 10 END AS vapour_press
FROM (SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1)
