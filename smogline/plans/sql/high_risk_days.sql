-- Per location: days observed and distinct days with at least one High reading.
WITH r AS (SELECT location, CAST(observed_at AS DATE) AS day, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS p
           FROM air_readings WHERE location IS NOT NULL AND observed_at IS NOT NULL),
     d AS (SELECT location, day, count(*) FILTER (WHERE p > 35.4) AS high_rows FROM r GROUP BY location, day)
SELECT location, count(*)::BIGINT AS days_observed, count(*) FILTER (WHERE high_rows > 0)::BIGINT AS high_risk_days
FROM d GROUP BY location
