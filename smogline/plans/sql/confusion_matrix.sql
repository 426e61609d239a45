-- Count per (actual, predicted) risk pair, all nine cells.
WITH r AS (SELECT pm25 AS a, pm10 / 2 AS b FROM air_readings
           WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm10 IS NOT NULL AND NOT isnan(pm10)),
     s AS (SELECT CASE WHEN a <= 12 THEN 'Low' WHEN a <= 35.4 THEN 'Moderate' ELSE 'High' END AS actual,
                  CASE WHEN b <= 12 THEN 'Low' WHEN b <= 35.4 THEN 'Moderate' ELSE 'High' END AS predicted FROM r),
     k AS (SELECT * FROM (VALUES ('High'), ('Low'), ('Moderate')) t(c))
SELECT x.c AS actual, y.c AS predicted, count(s.actual)::BIGINT AS count
FROM k x CROSS JOIN k y LEFT JOIN s ON s.actual = x.c AND s.predicted = y.c
GROUP BY 1, 2
