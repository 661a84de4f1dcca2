-- Per UTC day: rows whose position is more than 60 s older than last contact.
SELECT DATE '1970-01-01' + CAST(floor(last_contact / 86400) AS INTEGER) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE last_contact - time_position > 60) AS stale,
       max(last_contact - time_position) AS max_staleness_s
FROM flight WHERE last_contact IS NOT NULL AND time_position IS NOT NULL GROUP BY 1
