-- Take-offs and landings between consecutive observations of an aircraft.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
k AS (SELECT * REPLACE (lower(trim(icao24, (SELECT c FROM ws))) AS icao24),
             icao24 AS raw_icao24 FROM flight),
d AS (SELECT * FROM k
      WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY icao24, last_contact
                                 ORDER BY ingestion_timestamp, event_id,
                                          raw_icao24 NULLS LAST, longitude NULLS LAST, latitude NULLS LAST, on_ground NULLS LAST) = 1),
g AS (SELECT icao24, last_contact, on_ground, latitude, longitude,
             lag(on_ground) OVER w AS pg, lag(last_contact) OVER w AS pt
      FROM d WHERE on_ground IS NOT NULL
      WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact))
SELECT icao24, to_timestamp(last_contact) AS event_time, to_timestamp(pt) AS previous_time,
       CASE WHEN pg THEN 'takeoff' ELSE 'landing' END AS transition, latitude, longitude
FROM g WHERE pg IS NOT NULL AND pg <> on_ground
