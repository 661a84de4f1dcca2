-- Per ingestion_date folder of the metrics root: data files, bytes, newest write.
WITH r AS (
  SELECT substr(path, length('hdfs://nn1.example.internal:8020/aviation/processed/flight_metrics/') + 1) AS rest,
         length, modificationTime
  FROM landed_files
  WHERE starts_with(path, 'hdfs://nn1.example.internal:8020/aviation/processed/flight_metrics/')),
p AS (
  SELECT try_strptime(regexp_extract(rest, '^ingestion_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 1), '%Y-%m-%d')::DATE AS ingestion_date,
         regexp_extract(rest, '^ingestion_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 2) AS name,
         length, modificationTime
  FROM r)
SELECT ingestion_date,
       count(*) FILTER (WHERE NOT (starts_with(name, '.') OR starts_with(name, '_'))) AS data_files,
       coalesce(sum(length) FILTER (WHERE NOT (starts_with(name, '.') OR starts_with(name, '_'))), 0) AS data_bytes,
       max(modificationTime) AS newest
FROM p WHERE ingestion_date IS NOT NULL AND name <> ''
GROUP BY ingestion_date
