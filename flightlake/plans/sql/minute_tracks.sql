-- Tracks resampled to whole UTC minutes (max gap 300 s each side).
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
k AS (SELECT * REPLACE (lower(trim(icao24, (SELECT c FROM ws))) AS icao24),
             icao24 AS raw_icao24 FROM flight),
d AS (SELECT * FROM k
      WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY icao24, last_contact
                                 ORDER BY ingestion_timestamp, event_id,
                                          raw_icao24 NULLS LAST, longitude NULLS LAST, latitude NULLS LAST, baro_altitude NULLS LAST) = 1),
p AS (SELECT icao24, last_contact AS t, latitude, longitude,
             CASE WHEN NOT isnan(baro_altitude) THEN baro_altitude END AS alt
      FROM d WHERE latitude IS NOT NULL AND NOT isnan(latitude)
               AND longitude IS NOT NULL AND NOT isnan(longitude)),
q AS (SELECT *, lag(t) OVER w AS pt, lag(latitude) OVER w AS plat,
             lag(longitude) OVER w AS plon, lag(alt) OVER w AS palt
      FROM p WINDOW w AS (PARTITION BY icao24 ORDER BY t)),
m AS (SELECT q.*, unnest(range(CAST(greatest(floor(pt / 60) * 60 + 60, ceil((t - 300) / 60) * 60) AS BIGINT),
                               CAST(least(ceil(t / 60) * 60 - 60, floor((pt + 300) / 60) * 60) AS BIGINT) + 1,
                               60)) AS mm
      FROM q WHERE pt IS NOT NULL AND t - pt <= 600)
SELECT icao24, to_timestamp(t) AS minute, latitude, longitude, alt AS baro_altitude
FROM p WHERE t % 60 = 0
UNION ALL
SELECT icao24, to_timestamp(mm), plat + (latitude - plat) * ((mm - pt) / (t - pt)),
       plon + (longitude - plon) * ((mm - pt) / (t - pt)),
       CASE WHEN palt IS NOT NULL AND alt IS NOT NULL
            THEN palt + (alt - palt) * ((mm - pt) / (t - pt)) END
FROM m
