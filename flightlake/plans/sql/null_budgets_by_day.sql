-- Null profile and null-budget verdict per ingestion date of flight_metrics.
SELECT ingestion_date, count(*) AS total_rows,
       count(*) FILTER (WHERE icao24 IS NULL) AS null_icao24,
       count(*) FILTER (WHERE longitude IS NULL) AS null_longitude,
       count(*) FILTER (WHERE latitude IS NULL) AS null_latitude,
       count(*) FILTER (WHERE altitude_km IS NULL) AS null_altitude,
       count(*) FILTER (WHERE icao24 IS NULL) <= 5
         AND count(*) FILTER (WHERE longitude IS NULL) <= 10
         AND count(*) FILTER (WHERE latitude IS NULL) <= 10
         AND count(*) FILTER (WHERE altitude_km IS NULL) <= 15 AS within_budgets
FROM flight_metrics GROUP BY ingestion_date
