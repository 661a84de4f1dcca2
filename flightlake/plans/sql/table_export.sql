-- Every flight_metrics row, unchanged.
SELECT * FROM flight_metrics
