-- Exact median per feature (mean of the two middle values), missing values and fills.
WITH m AS (SELECT
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS v FROM air_readings) WHERE v IS NOT NULL) AS pm25,
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS v FROM air_readings) WHERE v IS NOT NULL) AS pm10,
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(no2) THEN NULL ELSE no2 END AS v FROM air_readings) WHERE v IS NOT NULL) AS no2,
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(so2) THEN NULL ELSE so2 END AS v FROM air_readings) WHERE v IS NOT NULL) AS so2,
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(co) THEN NULL ELSE co END AS v FROM air_readings) WHERE v IS NOT NULL) AS co,
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS v FROM air_readings) WHERE v IS NOT NULL) AS o3,
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS v FROM air_readings) WHERE v IS NOT NULL) AS temperature,
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS v FROM air_readings) WHERE v IS NOT NULL) AS humidity)
SELECT feature, (SELECT count(*) FROM air_readings)::BIGINT AS row_count, missing_count::BIGINT AS missing_count,
       (CASE WHEN median IS NULL THEN 0 ELSE missing_count END)::BIGINT AS filled_count, median FROM (
  SELECT 'pm25' AS feature, (SELECT count(*) FROM air_readings WHERE pm25 IS NULL OR isnan(pm25)) AS missing_count, (SELECT pm25 FROM m) AS median
  UNION ALL
  SELECT 'pm10' AS feature, (SELECT count(*) FROM air_readings WHERE pm10 IS NULL OR isnan(pm10)) AS missing_count, (SELECT pm10 FROM m) AS median
  UNION ALL
  SELECT 'no2' AS feature, (SELECT count(*) FROM air_readings WHERE no2 IS NULL OR isnan(no2)) AS missing_count, (SELECT no2 FROM m) AS median
  UNION ALL
  SELECT 'so2' AS feature, (SELECT count(*) FROM air_readings WHERE so2 IS NULL OR isnan(so2)) AS missing_count, (SELECT so2 FROM m) AS median
  UNION ALL
  SELECT 'co' AS feature, (SELECT count(*) FROM air_readings WHERE co IS NULL OR isnan(co)) AS missing_count, (SELECT co FROM m) AS median
  UNION ALL
  SELECT 'o3' AS feature, (SELECT count(*) FROM air_readings WHERE o3 IS NULL OR isnan(o3)) AS missing_count, (SELECT o3 FROM m) AS median
  UNION ALL
  SELECT 'temperature' AS feature, (SELECT count(*) FROM air_readings WHERE temperature IS NULL OR isnan(temperature)) AS missing_count, (SELECT temperature FROM m) AS median
  UNION ALL
  SELECT 'humidity' AS feature, (SELECT count(*) FROM air_readings WHERE humidity IS NULL OR isnan(humidity)) AS missing_count, (SELECT humidity FROM m) AS median
) t
