-- All flight_metrics rows of the latest ingestion date.
SELECT * FROM flight_metrics
WHERE ingestion_date = (SELECT max(ingestion_date) FROM flight_metrics)
