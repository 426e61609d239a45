-- Accepted requests with absent inputs set to the service defaults.
WITH d AS (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
     t AS (SELECT request_id, received_at, regexp_replace(payload, '^\s+|\s+$', '', 'g') AS body FROM d),
     o AS (SELECT request_id, received_at,
                  coalesce(body LIKE '{%}' AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false) AS is_object,
                  CASE WHEN body LIKE '{%}' AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS j FROM t),
     v AS (SELECT request_id, received_at, is_object,
           CASE WHEN json_type(j, '$."pm25"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST((j->>'$."pm25"') AS DOUBLE)) THEN TRY_CAST((j->>'$."pm25"') AS DOUBLE) WHEN json_type(j, '$."pm25"') = 'VARCHAR' AND regexp_full_match(regexp_replace((j->>'$."pm25"'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace((j->>'$."pm25"'), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace((j->>'$."pm25"'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pm25, json_exists(j, '$."pm25"') AS pm25_present,
           CASE WHEN json_type(j, '$."pm10"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST((j->>'$."pm10"') AS DOUBLE)) THEN TRY_CAST((j->>'$."pm10"') AS DOUBLE) WHEN json_type(j, '$."pm10"') = 'VARCHAR' AND regexp_full_match(regexp_replace((j->>'$."pm10"'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace((j->>'$."pm10"'), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace((j->>'$."pm10"'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pm10, json_exists(j, '$."pm10"') AS pm10_present,
           CASE WHEN json_type(j, '$."no2"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST((j->>'$."no2"') AS DOUBLE)) THEN TRY_CAST((j->>'$."no2"') AS DOUBLE) WHEN json_type(j, '$."no2"') = 'VARCHAR' AND regexp_full_match(regexp_replace((j->>'$."no2"'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace((j->>'$."no2"'), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace((j->>'$."no2"'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS no2, json_exists(j, '$."no2"') AS no2_present,
           CASE WHEN json_type(j, '$."so2"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST((j->>'$."so2"') AS DOUBLE)) THEN TRY_CAST((j->>'$."so2"') AS DOUBLE) WHEN json_type(j, '$."so2"') = 'VARCHAR' AND regexp_full_match(regexp_replace((j->>'$."so2"'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace((j->>'$."so2"'), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace((j->>'$."so2"'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS so2, json_exists(j, '$."so2"') AS so2_present,
           CASE WHEN json_type(j, '$."co"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST((j->>'$."co"') AS DOUBLE)) THEN TRY_CAST((j->>'$."co"') AS DOUBLE) WHEN json_type(j, '$."co"') = 'VARCHAR' AND regexp_full_match(regexp_replace((j->>'$."co"'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace((j->>'$."co"'), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace((j->>'$."co"'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS co, json_exists(j, '$."co"') AS co_present,
           CASE WHEN json_type(j, '$."o3"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST((j->>'$."o3"') AS DOUBLE)) THEN TRY_CAST((j->>'$."o3"') AS DOUBLE) WHEN json_type(j, '$."o3"') = 'VARCHAR' AND regexp_full_match(regexp_replace((j->>'$."o3"'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace((j->>'$."o3"'), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace((j->>'$."o3"'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS o3, json_exists(j, '$."o3"') AS o3_present,
           CASE WHEN json_type(j, '$."temperature"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST((j->>'$."temperature"') AS DOUBLE)) THEN TRY_CAST((j->>'$."temperature"') AS DOUBLE) WHEN json_type(j, '$."temperature"') = 'VARCHAR' AND regexp_full_match(regexp_replace((j->>'$."temperature"'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace((j->>'$."temperature"'), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace((j->>'$."temperature"'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS temperature, json_exists(j, '$."temperature"') AS temperature_present,
           CASE WHEN json_type(j, '$."humidity"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST((j->>'$."humidity"') AS DOUBLE)) THEN TRY_CAST((j->>'$."humidity"') AS DOUBLE) WHEN json_type(j, '$."humidity"') = 'VARCHAR' AND regexp_full_match(regexp_replace((j->>'$."humidity"'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace((j->>'$."humidity"'), '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace((j->>'$."humidity"'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS humidity, json_exists(j, '$."humidity"') AS humidity_present,
           CASE WHEN json_type(j, '$."location"') = 'VARCHAR' THEN j->>'$."location"' END AS location,
           json_exists(j, '$."location"') AS location_present FROM o)
SELECT request_id, CASE WHEN pm25_present THEN pm25 ELSE 25.0::DOUBLE END AS pm25, CASE WHEN pm10_present THEN pm10 ELSE 50.0::DOUBLE END AS pm10, CASE WHEN no2_present THEN no2 ELSE 30.0::DOUBLE END AS no2, CASE WHEN so2_present THEN so2 ELSE 10.0::DOUBLE END AS so2, CASE WHEN co_present THEN co ELSE 1.5::DOUBLE END AS co, CASE WHEN o3_present THEN o3 ELSE 40.0::DOUBLE END AS o3, CASE WHEN temperature_present THEN temperature ELSE 28.0::DOUBLE END AS temperature, CASE WHEN humidity_present THEN humidity ELSE 65.0::DOUBLE END AS humidity, CASE WHEN location_present THEN location ELSE 'Metro Manila' END AS location
FROM v WHERE is_object AND NOT coalesce(pm25_present AND pm25 IS NULL, false) AND NOT coalesce(pm10_present AND pm10 IS NULL, false) AND NOT coalesce(no2_present AND no2 IS NULL, false) AND NOT coalesce(so2_present AND so2 IS NULL, false) AND NOT coalesce(co_present AND co IS NULL, false) AND NOT coalesce(o3_present AND o3 IS NULL, false) AND NOT coalesce(temperature_present AND temperature IS NULL, false) AND NOT coalesce(humidity_present AND humidity IS NULL, false)
