-- Agreement of the pm25 risk with the pm10 / 2 risk over rows having both values.
WITH r AS (SELECT pm25 AS a, pm10 / 2 AS b FROM air_readings
           WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm10 IS NOT NULL AND NOT isnan(pm10)),
     s AS (SELECT CASE WHEN a <= 12 THEN 'Low' WHEN a <= 35.4 THEN 'Moderate' ELSE 'High' END AS actual,
                  CASE WHEN b <= 12 THEN 'Low' WHEN b <= 35.4 THEN 'Moderate' ELSE 'High' END AS predicted FROM r)
SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE actual = predicted)::BIGINT AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE actual = predicted) / count(*) END AS accuracy
FROM s
