-- Minimum, maximum and mean AQI over readings with a pm25 value.
WITH r AS (SELECT CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS p FROM air_readings),
     s AS (SELECT CASE WHEN p IS NULL THEN NULL WHEN p <= 12 THEN p * (50::DOUBLE / 12::DOUBLE) WHEN p <= 35.4 THEN 51 + (p - 12.1) * (49::DOUBLE / 23.3::DOUBLE) WHEN p <= 55.4 THEN 101 + (p - 35.5) * (49::DOUBLE / 19.9::DOUBLE) WHEN p <= 150.4 THEN 151 + (p - 55.5) * (49::DOUBLE / 94.9::DOUBLE) ELSE 201 + (p - 150.5) * (99::DOUBLE / 49.5::DOUBLE) END AS a FROM r)
SELECT min(a) AS min_aqi, max(a) AS max_aqi, (sum(CAST(round_even(a * 1e9, 0) AS BIGINT))::DOUBLE / 1e9) / count(a) AS mean_aqi, count(a)::BIGINT AS value_count
FROM s
