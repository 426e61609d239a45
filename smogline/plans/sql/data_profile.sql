-- Nulls (NaN included for doubles) per stored column, with row, column and total counts.
WITH c AS (
  SELECT count(*) AS row_count,
         count(*) FILTER (WHERE reading_id IS NULL) AS reading_id, count(*) FILTER (WHERE location IS NULL) AS location,
         count(*) FILTER (WHERE observed_at IS NULL) AS observed_at, count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at,
         count(*) FILTER (WHERE pm25 IS NULL OR isnan(pm25)) AS pm25, count(*) FILTER (WHERE pm10 IS NULL OR isnan(pm10)) AS pm10,
         count(*) FILTER (WHERE no2 IS NULL OR isnan(no2)) AS no2, count(*) FILTER (WHERE so2 IS NULL OR isnan(so2)) AS so2,
         count(*) FILTER (WHERE co IS NULL OR isnan(co)) AS co, count(*) FILTER (WHERE o3 IS NULL OR isnan(o3)) AS o3,
         count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS temperature,
         count(*) FILTER (WHERE humidity IS NULL OR isnan(humidity)) AS humidity,
         count(*) FILTER (WHERE qc_note IS NULL) AS qc_note
  FROM air_readings),
u AS (UNPIVOT c ON reading_id, location, observed_at, ingested_at, pm25, pm10, no2, so2, co, o3, temperature, humidity, qc_note
      INTO NAME column_name VALUE null_count)
SELECT column_name, row_count::BIGINT AS row_count, 13::INTEGER AS column_count, null_count::BIGINT AS null_count,
       (sum(null_count) OVER ())::BIGINT AS total_null_count
FROM u
