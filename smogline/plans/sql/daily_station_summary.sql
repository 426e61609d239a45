-- Per exact location and observation day: pm25 mean (exact sum of 1e-9 units), max, count and High rows.
WITH r AS (SELECT location, CAST(observed_at AS DATE) AS day, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS p
           FROM air_readings WHERE location IS NOT NULL AND observed_at IS NOT NULL)
SELECT location, day, (sum(CAST(round_even(p * 1e9, 0) AS BIGINT))::DOUBLE / 1e9) / count(p) AS avg_pm25, max(p) AS max_pm25,
       count(p)::BIGINT AS count_pm25, count(*) FILTER (WHERE p > 35.4)::BIGINT AS high_rows
FROM r GROUP BY location, day
