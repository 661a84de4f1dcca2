-- Each aircraft's most recent observation.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
k AS (SELECT * REPLACE (lower(trim(icao24, (SELECT c FROM ws))) AS icao24),
             icao24 AS raw_icao24 FROM flight),
SELECT icao24, last_contact, callsign, origin_country, longitude, latitude, baro_altitude,
       on_ground, velocity, true_track, vertical_rate, squawk, ingestion_timestamp, event_id
FROM k
WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY last_contact DESC,
                           ingestion_timestamp DESC, event_id DESC,
                           raw_icao24 NULLS LAST, callsign NULLS LAST, origin_country NULLS LAST, longitude NULLS LAST, latitude NULLS LAST, baro_altitude NULLS LAST, on_ground NULLS LAST, velocity NULLS LAST, true_track NULLS LAST, vertical_rate NULLS LAST, squawk NULLS LAST) = 1
