-- Per date, the five countries with the most distinct aircraft.
WITH g AS (
  SELECT ingestion_date, origin_country, count(DISTINCT icao24) AS aircraft,
         count(*) AS observations
  FROM flight_metrics WHERE origin_country IS NOT NULL
  GROUP BY ingestion_date, origin_country),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ingestion_date
            ORDER BY aircraft DESC, observations DESC, origin_country ASC) AS rnk
  FROM g)
SELECT ingestion_date AS flight_date, CAST(rnk AS INTEGER) AS rank, origin_country,
       aircraft, observations
FROM r WHERE rnk <= 5
