-- Traffic totals per (date, country), per date and overall.
SELECT 'country' AS level, ingestion_date AS flight_date, origin_country,
       count(DISTINCT icao24) AS unique_aircraft, count(*) AS observations,
       count(*) FILTER (WHERE is_anomaly) AS anomalies
FROM flight_metrics GROUP BY ingestion_date, origin_country
UNION ALL
SELECT 'date', ingestion_date, NULL, count(DISTINCT icao24), count(*),
       count(*) FILTER (WHERE is_anomaly)
FROM flight_metrics GROUP BY ingestion_date
UNION ALL
SELECT 'all', NULL, NULL, count(DISTINCT icao24), count(*),
       count(*) FILTER (WHERE is_anomaly)
FROM flight_metrics
