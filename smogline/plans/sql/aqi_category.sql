-- AQI band of every stored reading, from the unrounded index.
WITH r AS (SELECT reading_id, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS p FROM air_readings),
     s AS (SELECT reading_id, CASE WHEN p IS NULL THEN NULL WHEN p <= 12 THEN p * (50::DOUBLE / 12::DOUBLE) WHEN p <= 35.4 THEN 51 + (p - 12.1) * (49::DOUBLE / 23.3::DOUBLE) WHEN p <= 55.4 THEN 101 + (p - 35.5) * (49::DOUBLE / 19.9::DOUBLE) WHEN p <= 150.4 THEN 151 + (p - 55.5) * (49::DOUBLE / 94.9::DOUBLE) ELSE 201 + (p - 150.5) * (99::DOUBLE / 49.5::DOUBLE) END AS a FROM r)
SELECT reading_id, a AS aqi, CASE WHEN a IS NULL THEN NULL WHEN a <= 50 THEN 'Good' WHEN a <= 100 THEN 'Moderate' WHEN a <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN a <= 200 THEN 'Unhealthy' ELSE 'Very Unhealthy' END AS aqi_category FROM s
