-- Headline figures: all stored rows, pm25 statistics, rows above the Moderate band.
WITH r AS (SELECT CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS p FROM air_readings)
SELECT count(*)::BIGINT AS total_samples, (sum(CAST(round_even(p * 1e9, 0) AS BIGINT))::DOUBLE / 1e9) / count(p) AS avg_pm25,
       max(p) AS max_pm25, min(p) AS min_pm25, count(*) FILTER (WHERE p > 35.4)::BIGINT AS high_risk_days,
       0.0::DOUBLE AS model_accuracy
FROM r
