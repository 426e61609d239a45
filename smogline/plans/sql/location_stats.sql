-- Mean, maximum and count of pm25 per exact location text.
WITH r AS (SELECT location, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS p FROM air_readings WHERE location IS NOT NULL)
SELECT location, (sum(CAST(round_even(p * 1e9, 0) AS BIGINT))::DOUBLE / 1e9) / count(p) AS avg_pm25, max(p) AS max_pm25, count(p)::BIGINT AS count_pm25
FROM r GROUP BY location ORDER BY location
