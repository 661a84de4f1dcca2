-- flight_metrics rows for the latest ingestion date of flight, processed at
-- 2025-06-01 00:00 UTC; rows missing event_id or icao24 are left out.
WITH run AS (SELECT max(try_cast(ingestion_date AS DATE)) AS run_date FROM flight)
SELECT icao24, callsign, origin_country,
       CASE WHEN NOT isnan(baro_altitude) THEN baro_altitude END / 1000 AS altitude_km,
       CASE WHEN NOT isnan(velocity) THEN velocity END * 3.6 AS speed_kmh,
       CASE WHEN on_ground THEN 'ground'
            WHEN vertical_rate IS NULL OR isnan(vertical_rate) THEN 'unknown'
            WHEN vertical_rate > 2.5 THEN 'climb'
            WHEN vertical_rate < -2.5 THEN 'descent'
            ELSE 'cruise' END AS flight_phase,
       coalesce(baro_altitude > 15000 AND NOT isnan(baro_altitude), false)
         OR coalesce(velocity > 340 AND NOT isnan(velocity), false)
         OR coalesce(abs(vertical_rate) > 25 AND NOT isnan(vertical_rate), false) AS is_anomaly,
       (SELECT run_date FROM run) AS ingestion_date,
       TIMESTAMPTZ '2025-06-01 00:00:00+00' AS processing_time,
       longitude, latitude
FROM flight
WHERE ingestion_date = (SELECT strftime(run_date, '%Y-%m-%d') FROM run)
  AND event_id IS NOT NULL AND icao24 IS NOT NULL
