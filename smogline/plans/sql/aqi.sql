-- Five-segment PM2.5 index of every stored reading.
WITH r AS (SELECT reading_id, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS p FROM air_readings)
SELECT reading_id, p AS pm25, CASE WHEN p IS NULL THEN NULL WHEN p <= 12 THEN p * (50::DOUBLE / 12::DOUBLE) WHEN p <= 35.4 THEN 51 + (p - 12.1) * (49::DOUBLE / 23.3::DOUBLE) WHEN p <= 55.4 THEN 101 + (p - 35.5) * (49::DOUBLE / 19.9::DOUBLE) WHEN p <= 150.4 THEN 151 + (p - 55.5) * (49::DOUBLE / 94.9::DOUBLE) ELSE 201 + (p - 150.5) * (99::DOUBLE / 49.5::DOUBLE) END AS aqi FROM r
