-- Per landing date: rows landed and metric rows loaded.
WITH f AS (SELECT TRY_CAST(ingestion_date AS DATE) AS day, count(*) AS landed FROM flight GROUP BY 1),
m AS (SELECT ingestion_date AS day, count(*) AS loaded FROM flight_metrics GROUP BY 1)
SELECT f.day, f.landed, coalesce(m.loaded, 0) AS loaded
FROM f LEFT JOIN m ON f.day = m.day
WHERE f.day IS NOT NULL
