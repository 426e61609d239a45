-- Risk level of every stored reading from pm25 (NaN as NULL).
WITH r AS (SELECT reading_id, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS p FROM air_readings)
SELECT reading_id, p AS pm25, CASE WHEN p IS NULL THEN NULL WHEN p <= 12 THEN 'Low' WHEN p <= 35.4 THEN 'Moderate' ELSE 'High' END AS risk_level FROM r
