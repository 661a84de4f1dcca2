-- The most aircraft in the air at one second of each hour, counted second by second.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
k AS (SELECT * REPLACE (lower(trim(icao24, (SELECT c FROM ws))) AS icao24),
             icao24 AS raw_icao24 FROM tracks),
d AS (SELECT * FROM k
      WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY icao24, last_contact
                                 ORDER BY ingestion_timestamp, event_id,
                                          raw_icao24 NULLS LAST, on_ground NULLS LAST) = 1),
o AS (
  SELECT icao24, last_contact AS t, on_ground, lead(last_contact) OVER w AS nt, lead(on_ground) OVER w AS ng
  FROM d WHERE on_ground IS NOT NULL WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact)),
air AS (SELECT DISTINCT icao24, unnest(range(t, CASE WHEN NOT ng AND nt - t <= 1800 THEN nt + 1 ELSE t + 1 END)) AS s
        FROM o WHERE NOT on_ground),
n AS (SELECT s, count(*) AS c FROM air GROUP BY s)
SELECT to_timestamp(s - s % 3600)::TIMESTAMP AS hour_start, max(c) AS peak_aircraft,
       to_timestamp(arg_max(s, c * 100000 - s % 3600))::TIMESTAMP AS peak_time
FROM n GROUP BY s - s % 3600
