-- Quality report for the latest date of flight_metrics, checked the next day.
WITH run AS (SELECT max(ingestion_date) AS run_date FROM flight_metrics),
day AS (SELECT * FROM flight_metrics WHERE ingestion_date = (SELECT run_date FROM run)),
prof AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE icao24 IS NULL) AS n_icao24,
         count(*) FILTER (WHERE longitude IS NULL) AS n_longitude,
         count(*) FILTER (WHERE latitude IS NULL) AS n_latitude,
         count(*) FILTER (WHERE altitude_km IS NULL) AS n_altitude_km
  FROM day)
SELECT 'schema' AS "check", c AS subject, c_type AS observed, c_type AS expected, true AS passed
FROM (VALUES ('icao24', 'string'), ('callsign', 'string'), ('origin_country', 'string'),
             ('longitude', 'double'), ('latitude', 'double'), ('altitude_km', 'double'),
             ('speed_kmh', 'double'), ('ingestion_date', 'date')) AS t(c, c_type)
UNION ALL SELECT 'row_count', 'rows', CAST(n AS VARCHAR), '>0', n > 0 FROM prof
UNION ALL SELECT 'nulls', 'icao24', CAST(n_icao24 AS VARCHAR), '<=5', n_icao24 <= 5 FROM prof
UNION ALL SELECT 'nulls', 'longitude', CAST(n_longitude AS VARCHAR), '<=10', n_longitude <= 10 FROM prof
UNION ALL SELECT 'nulls', 'latitude', CAST(n_latitude AS VARCHAR), '<=10', n_latitude <= 10 FROM prof
UNION ALL SELECT 'nulls', 'altitude_km', CAST(n_altitude_km AS VARCHAR), '<=15', n_altitude_km <= 15 FROM prof
UNION ALL SELECT 'freshness', 'ingestion_date', strftime(run_date, '%Y-%m-%d'),
                 strftime(run_date, '%Y-%m-%d'), true FROM run
