-- Missing features filled with the exact whole-table median (NaN counts as missing).
WITH m AS (SELECT
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS v FROM air_readings) WHERE v IS NOT NULL) AS pm25,
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS v FROM air_readings) WHERE v IS NOT NULL) AS pm10,
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(no2) THEN NULL ELSE no2 END AS v FROM air_readings) WHERE v IS NOT NULL) AS no2,
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(so2) THEN NULL ELSE so2 END AS v FROM air_readings) WHERE v IS NOT NULL) AS so2,
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(co) THEN NULL ELSE co END AS v FROM air_readings) WHERE v IS NOT NULL) AS co,
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS v FROM air_readings) WHERE v IS NOT NULL) AS o3,
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS v FROM air_readings) WHERE v IS NOT NULL) AS temperature,
  (SELECT CASE WHEN count(v) = 0 THEN NULL ELSE (list_sort(list(v))[(count(v) + 1) // 2] + list_sort(list(v))[count(v) // 2 + 1]) / 2 END FROM (SELECT CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS v FROM air_readings) WHERE v IS NOT NULL) AS humidity)
SELECT a.reading_id, coalesce(CASE WHEN isnan(a.pm25) THEN NULL ELSE a.pm25 END, m.pm25) AS pm25, coalesce(CASE WHEN isnan(a.pm10) THEN NULL ELSE a.pm10 END, m.pm10) AS pm10, coalesce(CASE WHEN isnan(a.no2) THEN NULL ELSE a.no2 END, m.no2) AS no2, coalesce(CASE WHEN isnan(a.so2) THEN NULL ELSE a.so2 END, m.so2) AS so2, coalesce(CASE WHEN isnan(a.co) THEN NULL ELSE a.co END, m.co) AS co, coalesce(CASE WHEN isnan(a.o3) THEN NULL ELSE a.o3 END, m.o3) AS o3, coalesce(CASE WHEN isnan(a.temperature) THEN NULL ELSE a.temperature END, m.temperature) AS temperature, coalesce(CASE WHEN isnan(a.humidity) THEN NULL ELSE a.humidity END, m.humidity) AS humidity FROM air_readings a CROSS JOIN m
