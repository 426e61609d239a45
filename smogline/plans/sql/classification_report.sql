-- Precision, recall, F1 and support per class of the pm25 / pm10-based risk pairs, with averages
-- computed in the fixed class order High, Low, Moderate.
WITH r AS (SELECT pm25 AS a, pm10 / 2 AS b FROM air_readings
           WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm10 IS NOT NULL AND NOT isnan(pm10)),
     s AS (SELECT CASE WHEN a <= 12 THEN 'Low' WHEN a <= 35.4 THEN 'Moderate' ELSE 'High' END AS actual,
                  CASE WHEN b <= 12 THEN 'Low' WHEN b <= 35.4 THEN 'Moderate' ELSE 'High' END AS predicted FROM r),
     k AS (SELECT count(*) FILTER (WHERE actual = 'High' AND predicted = 'High') AS HH,
         count(*) FILTER (WHERE actual = 'High' AND predicted = 'Low') AS HL,
         count(*) FILTER (WHERE actual = 'High' AND predicted = 'Moderate') AS HM,
         count(*) FILTER (WHERE actual = 'Low' AND predicted = 'High') AS LH,
         count(*) FILTER (WHERE actual = 'Low' AND predicted = 'Low') AS LL,
         count(*) FILTER (WHERE actual = 'Low' AND predicted = 'Moderate') AS LM,
         count(*) FILTER (WHERE actual = 'Moderate' AND predicted = 'High') AS MH,
         count(*) FILTER (WHERE actual = 'Moderate' AND predicted = 'Low') AS ML,
         count(*) FILTER (WHERE actual = 'Moderate' AND predicted = 'Moderate') AS MM FROM s),
     c AS (SELECT (HH+HL+HM) AS s_H, CASE WHEN (HH+LH+MH) > 0 THEN HH / (HH+LH+MH) ELSE 0.0::DOUBLE END AS p_H, CASE WHEN (HH+HL+HM) > 0 THEN HH / (HH+HL+HM) ELSE 0.0::DOUBLE END AS r_H,
                  (LH+LL+LM) AS s_L, CASE WHEN (HL+LL+ML) > 0 THEN LL / (HL+LL+ML) ELSE 0.0::DOUBLE END AS p_L, CASE WHEN (LH+LL+LM) > 0 THEN LL / (LH+LL+LM) ELSE 0.0::DOUBLE END AS r_L,
                  (MH+ML+MM) AS s_M, CASE WHEN (HM+LM+MM) > 0 THEN MM / (HM+LM+MM) ELSE 0.0::DOUBLE END AS p_M, CASE WHEN (MH+ML+MM) > 0 THEN MM / (MH+ML+MM) ELSE 0.0::DOUBLE END AS r_M FROM k),
     d AS (SELECT *, CASE WHEN p_H + r_H > 0 THEN 2 * p_H * r_H / (p_H + r_H) ELSE 0.0::DOUBLE END AS f_H, CASE WHEN p_L + r_L > 0 THEN 2 * p_L * r_L / (p_L + r_L) ELSE 0.0::DOUBLE END AS f_L, CASE WHEN p_M + r_M > 0 THEN 2 * p_M * r_M / (p_M + r_M) ELSE 0.0::DOUBLE END AS f_M FROM c)
SELECT 'High' AS label, p_H AS precision, r_H AS recall, f_H AS f1, s_H::BIGINT AS support FROM d
UNION ALL
SELECT 'Low' AS label, p_L AS precision, r_L AS recall, f_L AS f1, s_L::BIGINT AS support FROM d
UNION ALL
SELECT 'Moderate' AS label, p_M AS precision, r_M AS recall, f_M AS f1, s_M::BIGINT AS support FROM d
UNION ALL
SELECT 'macro avg', ((p_H + p_L) + p_M) / 3.0::DOUBLE, ((r_H + r_L) + r_M) / 3.0::DOUBLE, ((f_H + f_L) + f_M) / 3.0::DOUBLE, (s_H + s_L + s_M)::BIGINT FROM d
UNION ALL
SELECT 'weighted avg', CASE WHEN (s_H + s_L + s_M) > 0 THEN ((p_H * s_H + p_L * s_L) + p_M * s_M) / (s_H + s_L + s_M) ELSE 0.0::DOUBLE END, CASE WHEN (s_H + s_L + s_M) > 0 THEN ((r_H * s_H + r_L * s_L) + r_M * s_M) / (s_H + s_L + s_M) ELSE 0.0::DOUBLE END, CASE WHEN (s_H + s_L + s_M) > 0 THEN ((f_H * s_H + f_L * s_L) + f_M * s_M) / (s_H + s_L + s_M) ELSE 0.0::DOUBLE END, (s_H + s_L + s_M)::BIGINT FROM d
