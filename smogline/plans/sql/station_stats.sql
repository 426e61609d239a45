-- Per station code (lower-cased, surrounding spaces removed): pm25 mean, max, count, rows and spellings.
WITH r AS (SELECT location, lower(trim(location, ' ')) AS station, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS p
           FROM air_readings WHERE location IS NOT NULL)
SELECT station, (sum(CAST(round_even(p * 1e9, 0) AS BIGINT))::DOUBLE / 1e9) / count(p) AS avg_pm25, max(p) AS max_pm25, count(p)::BIGINT AS count_pm25,
       count(*)::BIGINT AS rows, count(DISTINCT location)::BIGINT AS spellings
FROM r WHERE station <> '' GROUP BY station ORDER BY station
