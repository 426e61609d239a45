-- Balanced weight n / (k * n_class) per risk level of the median-filled pm25.
WITH m AS (SELECT (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS v FROM air_readings) WHERE v IS NOT NULL) AS med),
     r AS (SELECT coalesce(CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END, m.med) AS p FROM air_readings CROSS JOIN m),
     s AS (SELECT CASE WHEN p IS NULL THEN NULL WHEN p <= 12 THEN 'Low' WHEN p <= 35.4 THEN 'Moderate' ELSE 'High' END AS risk_level FROM r),
     g AS (SELECT risk_level, count(*) AS n_rows FROM s WHERE risk_level IS NOT NULL GROUP BY risk_level)
SELECT risk_level, n_rows::BIGINT AS n_rows, sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS weight FROM g
