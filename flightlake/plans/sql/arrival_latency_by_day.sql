-- Per UTC day of last_contact: how late rows reached the landing table.
SELECT DATE '1970-01-01' + CAST(floor(last_contact / 86400) AS INTEGER) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE ingestion_timestamp - last_contact > 600) AS late_10m,
       count(*) FILTER (WHERE ingestion_timestamp - last_contact > 86400) AS late_1d,
       count(*) FILTER (WHERE ingestion_timestamp - last_contact < 0) AS early,
       max(ingestion_timestamp - last_contact) AS max_latency_s
FROM flight WHERE last_contact IS NOT NULL GROUP BY 1
