-- Fields and value types of the topic's messages.
WITH v AS (SELECT "timestamp", decode(value) AS v FROM messages
           WHERE value IS NOT NULL AND octet_length(value) > 0
             AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
e AS (SELECT DISTINCT ON (v.rowid, j.key) "timestamp", j.key AS field, j.type AS kind
      FROM (SELECT *, row_number() OVER () AS rowid FROM v) v, json_each(v.v) j)
SELECT field,
       CASE kind WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
                 WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS records, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       field IN ('icao24', 'callsign', 'origin_country', 'time_position', 'last_contact', 'longitude', 'latitude',
                 'baro_altitude', 'on_ground', 'velocity', 'true_track', 'vertical_rate', 'sensors', 'geo_altitude',
                 'squawk', 'spi', 'position_source') AS declared
FROM e GROUP BY ALL
