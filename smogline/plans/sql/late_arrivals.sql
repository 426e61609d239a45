-- Per exact location and observation day: records, records ingested over an hour late, largest delay (s).
WITH r AS (SELECT location, CAST(observed_at AS DATE) AS day,
                  epoch(ingested_at)::BIGINT - epoch(observed_at)::BIGINT AS delay
           FROM air_readings WHERE location IS NOT NULL AND observed_at IS NOT NULL)
SELECT location, day, count(*)::BIGINT AS records, count(*) FILTER (WHERE delay > 3600)::BIGINT AS late_records,
       max(delay)::BIGINT AS max_delay_seconds
FROM r GROUP BY location, day
