-- Flights between airport clusters: a take-off and the next landing of the aircraft.
WITH RECURSIVE ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
k AS (SELECT * REPLACE (lower(trim(icao24, (SELECT c FROM ws))) AS icao24),
             icao24 AS raw_icao24 FROM tracks),
d AS (SELECT * FROM k
      WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY icao24, last_contact
                                 ORDER BY ingestion_timestamp, event_id,
                                          raw_icao24 NULLS LAST, longitude NULLS LAST, latitude NULLS LAST, on_ground NULLS LAST) = 1),
g AS (SELECT icao24, latitude, longitude, CAST(floor(latitude * 100) AS BIGINT) AS la,
             CAST(floor(longitude * 100) AS BIGINT) AS lo
      FROM d WHERE on_ground AND latitude IS NOT NULL AND NOT isnan(latitude)
        AND longitude IS NOT NULL AND NOT isnan(longitude)
        AND NOT (latitude = 0 AND longitude = 0)),
busy AS (SELECT la, lo FROM g GROUP BY la, lo HAVING count(*) >= 20),
edge AS (SELECT a.la, a.lo, b.la AS nla, b.lo AS nlo FROM busy a JOIN busy b
         ON abs(a.la - b.la) <= 1 AND abs(a.lo - b.lo) <= 1),
reach(la, lo, rla, rlo) AS (
  SELECT la, lo, la, lo FROM busy
  UNION
  SELECT r.la, r.lo, e.nla, e.nlo FROM reach r JOIN edge e ON r.rla = e.la AND r.rlo = e.lo),
lab AS (SELECT la, lo, min([rla, rlo]) AS label FROM reach GROUP BY la, lo),
tr AS (
  SELECT icao24, last_contact, latitude, longitude, on_ground,
         CASE WHEN lag(on_ground) OVER w THEN 'takeoff' ELSE 'landing' END AS kind,
         lag(on_ground) OVER w AS pg, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM d WHERE on_ground IS NOT NULL
  WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact)),
pos AS (
  SELECT icao24, kind, last_contact,
         CASE WHEN kind = 'takeoff' THEN plat ELSE latitude END AS lat,
         CASE WHEN kind = 'takeoff' THEN plon ELSE longitude END AS lon
  FROM tr WHERE pg IS NOT NULL AND pg <> on_ground),
seq AS (
  SELECT icao24, kind, last_contact, lat, lon, lag(kind) OVER w AS pkind, lag(last_contact) OVER w AS pt,
         lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM pos WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact)),
fl AS (
  SELECT icao24, last_contact - pt AS s, CAST(floor(plat * 100) AS BIGINT) AS ola, CAST(floor(plon * 100) AS BIGINT) AS olo,
         CAST(floor(lat * 100) AS BIGINT) AS la, CAST(floor(lon * 100) AS BIGINT) AS lo
  FROM seq WHERE kind = 'landing' AND pkind = 'takeoff'
    AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon) AND NOT (lat = 0 AND lon = 0)
    AND plat IS NOT NULL AND NOT isnan(plat) AND plon IS NOT NULL AND NOT isnan(plon) AND NOT (plat = 0 AND plon = 0))
SELECT CAST(o.label[1] AS VARCHAR) || '_' || CAST(o.label[2] AS VARCHAR) AS origin_key,
       CAST(d.label[1] AS VARCHAR) || '_' || CAST(d.label[2] AS VARCHAR) AS destination_key,
       count(*) AS flights, count(DISTINCT icao24) AS aircraft, median(s) / 60 AS median_minutes
FROM fl JOIN lab o ON fl.ola = o.la AND fl.olo = o.lo JOIN lab d ON fl.la = d.la AND fl.lo = d.lo
GROUP BY o.label, d.label
