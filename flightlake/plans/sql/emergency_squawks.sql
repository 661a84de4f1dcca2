-- Aircraft squawking 7500, 7600 or 7700, per code and UTC day.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
k AS (SELECT * REPLACE (lower(trim(icao24, (SELECT c FROM ws))) AS icao24),
             icao24 AS raw_icao24 FROM flight),
d AS (SELECT * FROM k
      WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY icao24, last_contact
                                 ORDER BY ingestion_timestamp, event_id,
                                          raw_icao24 NULLS LAST, squawk NULLS LAST) = 1),
e AS (SELECT *, trim(squawk, (SELECT c FROM ws)) AS sq FROM d)
SELECT icao24, sq AS squawk,
       DATE '1970-01-01' + CAST(floor(last_contact / 86400) AS INTEGER) AS day,
       CASE sq WHEN '7500' THEN 'hijack' WHEN '7600' THEN 'radio_failure'
               ELSE 'emergency' END AS meaning,
       count(*) AS observations,
       to_timestamp(min(last_contact)) AS first_seen,
       to_timestamp(max(last_contact)) AS last_seen
FROM e WHERE sq IN ('7500', '7600', '7700')
GROUP BY icao24, sq, 3
