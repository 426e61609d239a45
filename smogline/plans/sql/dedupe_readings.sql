-- One row per reading_id; re-delivered copies are identical, so any copy will do.
SELECT * FROM air_readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1
