-- Per aircraft and UTC day: positions, first/last contact, top altitude, callsigns.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
k AS (SELECT * REPLACE (lower(trim(icao24, (SELECT c FROM ws))) AS icao24),
             icao24 AS raw_icao24 FROM flight),
d AS (SELECT * FROM k
      WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY icao24, last_contact
                                 ORDER BY ingestion_timestamp, event_id,
                                          raw_icao24 NULLS LAST, callsign NULLS LAST, baro_altitude NULLS LAST) = 1),
a AS (SELECT *, upper(trim(callsign, (SELECT c FROM ws))) AS cs,
             CASE WHEN NOT isnan(baro_altitude) THEN baro_altitude END AS alt FROM d)
SELECT icao24, DATE '1970-01-01' + CAST(floor(last_contact / 86400) AS INTEGER) AS day,
       count(*) AS observations,
       to_timestamp(min(last_contact)) AS first_seen,
       to_timestamp(max(last_contact)) AS last_seen,
       max(alt) AS max_altitude,
       coalesce(list_sort(list_distinct(list(cs) FILTER (WHERE cs <> ''))), []) AS callsigns
FROM a GROUP BY icao24, 2
