-- Rows per risk level with its class code, largest first.
WITH r AS (SELECT CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS p FROM air_readings),
     s AS (SELECT CASE WHEN p IS NULL THEN NULL WHEN p <= 12 THEN 'Low' WHEN p <= 35.4 THEN 'Moderate' ELSE 'High' END AS risk_level FROM r)
SELECT risk_level,
       CASE risk_level WHEN 'High' THEN 0.0::DOUBLE WHEN 'Low' THEN 1.0::DOUBLE WHEN 'Moderate' THEN 2.0::DOUBLE END AS label,
       count(*)::BIGINT AS count
FROM s WHERE risk_level IS NOT NULL GROUP BY risk_level ORDER BY count DESC, risk_level
