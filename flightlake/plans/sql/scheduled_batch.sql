-- Country summary of the metrics built for the latest landed date.
WITH run AS (SELECT max(try_cast(ingestion_date AS DATE)) AS run_date FROM flight),
m AS (
  SELECT origin_country, icao24,
         CASE WHEN NOT isnan(baro_altitude) THEN baro_altitude END / 1000 AS alt,
         CASE WHEN NOT isnan(velocity) THEN velocity END * 3.6 AS spd
  FROM flight
  WHERE ingestion_date = (SELECT strftime(run_date, '%Y-%m-%d') FROM run)
    AND event_id IS NOT NULL AND icao24 IS NOT NULL)
SELECT origin_country, (SELECT run_date FROM run) AS flight_date,
       count(DISTINCT icao24) AS unique_aircraft, count(*) AS total_flights,
       sum(alt) / nullif(count(alt), 0) AS avg_altitude_km,
       sum(spd) / nullif(count(spd), 0) AS avg_speed_kmh
FROM m GROUP BY origin_country
