-- Airborne pairs within 5 km and 300 m at the same second.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
k AS (SELECT * REPLACE (lower(trim(icao24, (SELECT c FROM ws))) AS icao24),
             icao24 AS raw_icao24 FROM flight),
d AS (SELECT * FROM k
      WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY icao24, last_contact
                                 ORDER BY ingestion_timestamp, event_id,
                                          raw_icao24 NULLS LAST, longitude NULLS LAST, latitude NULLS LAST, baro_altitude NULLS LAST, on_ground NULLS LAST) = 1),
p AS (SELECT icao24, last_contact, latitude, longitude, baro_altitude FROM d
      WHERE on_ground = false AND latitude IS NOT NULL AND NOT isnan(latitude)
        AND longitude IS NOT NULL AND NOT isnan(longitude)
        AND baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)
        AND NOT (latitude = 0 AND longitude = 0)),
j AS (SELECT a.last_contact AS t, a.icao24 AS icao24_a, b.icao24 AS icao24_b,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_km,
             abs(a.baro_altitude - b.baro_altitude) AS altitude_diff_m
      FROM p a JOIN p b ON a.last_contact = b.last_contact AND a.icao24 < b.icao24)
SELECT to_timestamp(t) AS at, icao24_a, icao24_b, distance_km, altitude_diff_m
FROM j WHERE distance_km < 5 AND altitude_diff_m < 300
