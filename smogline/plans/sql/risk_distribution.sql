-- Percent of rows with a pm25 value at each risk level.
WITH r AS (SELECT CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS p FROM air_readings),
     s AS (SELECT CASE WHEN p IS NULL THEN NULL WHEN p <= 12 THEN 'Low' WHEN p <= 35.4 THEN 'Moderate' ELSE 'High' END AS risk_level FROM r WHERE p IS NOT NULL),
     g AS (SELECT risk_level, count(*) AS n FROM s GROUP BY risk_level)
SELECT risk_level, 100.0::DOUBLE * n / sum(n) OVER () AS percent FROM g
