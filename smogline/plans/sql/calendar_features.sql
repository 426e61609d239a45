-- Calendar fields of observed_at; Monday is 0 and a NULL time is not a weekend.
SELECT reading_id, observed_at,
       CAST(year(observed_at) AS INTEGER) AS year, CAST(month(observed_at) AS INTEGER) AS month,
       CAST(day(observed_at) AS INTEGER) AS day, CAST(hour(observed_at) AS INTEGER) AS hour,
       CAST(isodow(observed_at) - 1 AS INTEGER) AS dayofweek,
       CAST(CASE WHEN isodow(observed_at) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM air_readings
