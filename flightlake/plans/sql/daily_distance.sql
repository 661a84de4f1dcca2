-- Great-circle distance per aircraft and UTC day.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
k AS (SELECT * REPLACE (lower(trim(icao24, (SELECT c FROM ws))) AS icao24),
             icao24 AS raw_icao24 FROM flight),
d AS (SELECT * FROM k
      WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY icao24, last_contact
                                 ORDER BY ingestion_timestamp, event_id,
                                          raw_icao24 NULLS LAST, longitude NULLS LAST, latitude NULLS LAST) = 1),
p AS (SELECT icao24, last_contact, latitude, longitude FROM d
      WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL
        AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0)),
s AS (SELECT *, lag(last_contact) OVER w AS pt, lag(latitude) OVER w AS plat,
             lag(longitude) OVER w AS plon
      FROM p WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact)),
st AS (SELECT *, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(latitude) - radians(plat)) / 2), 2) + cos(radians(plat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plon)) / 2), 2)))) AS km FROM s)
SELECT icao24, DATE '1970-01-01' + CAST(floor(last_contact / 86400) AS INTEGER) AS day,
       count(*) AS positions,
       coalesce(sum(CASE WHEN floor(pt / 86400) = floor(last_contact / 86400) THEN km ELSE 0.0 END), 0.0)
         AS distance_km
FROM st GROUP BY icao24, 2
