-- Alphabetical class codes of the risk level and the decoded name.
WITH r AS (SELECT reading_id, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS p FROM air_readings),
     s AS (SELECT reading_id, CASE WHEN p IS NULL THEN NULL WHEN p <= 12 THEN 'Low' WHEN p <= 35.4 THEN 'Moderate' ELSE 'High' END AS risk_level FROM r)
SELECT reading_id, risk_level,
       CASE risk_level WHEN 'High' THEN 0.0::DOUBLE WHEN 'Low' THEN 1.0::DOUBLE WHEN 'Moderate' THEN 2.0::DOUBLE END AS label,
       risk_level AS decoded
FROM s
