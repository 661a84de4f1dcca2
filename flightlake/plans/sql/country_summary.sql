-- Country summary for the latest ingestion date of flight_metrics: distinct
-- aircraft, rows and means of altitude and speed (NaN as NULL).
WITH run AS (SELECT max(ingestion_date) AS run_date FROM flight_metrics),
m AS (
  SELECT origin_country, ingestion_date, icao24,
         CASE WHEN NOT isnan(altitude_km) THEN altitude_km END AS alt,
         CASE WHEN NOT isnan(speed_kmh) THEN speed_kmh END AS spd
  FROM flight_metrics WHERE ingestion_date = (SELECT run_date FROM run))
SELECT origin_country, ingestion_date AS flight_date,
       count(DISTINCT icao24) AS unique_aircraft,
       count(*) AS total_flights,
       sum(alt) / nullif(count(alt), 0) AS avg_altitude_km,
       sum(spd) / nullif(count(spd), 0) AS avg_speed_kmh
FROM m GROUP BY origin_country, ingestion_date
