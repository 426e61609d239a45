-- Mean pm25 per (year, month) of observed_at; the mean sums exact 1e-9 units.
WITH r AS (SELECT observed_at, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS p FROM air_readings WHERE observed_at IS NOT NULL)
SELECT CAST(year(observed_at) AS INTEGER) AS year, CAST(month(observed_at) AS INTEGER) AS month,
       printf('%04d-%02d', year(observed_at), month(observed_at)) AS period,
       (sum(CAST(round_even(p * 1e9, 0) AS BIGINT))::DOUBLE / 1e9) / count(p) AS avg_pm25
FROM r GROUP BY 1, 2, 3 ORDER BY 1, 2
