-- Connected clusters (8-neighbour) of 0.01-degree ground cells with at least 20 fixes.
WITH RECURSIVE ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
k AS (SELECT * REPLACE (lower(trim(icao24, (SELECT c FROM ws))) AS icao24),
             icao24 AS raw_icao24 FROM flight),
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
m AS (SELECT g.*, lab.label FROM g JOIN lab USING (la, lo))
SELECT CAST(label[1] AS VARCHAR) || '_' || CAST(label[2] AS VARCHAR) AS cluster_key,
       count(DISTINCT (la, lo)) AS cells, count(*) AS observations,
       count(DISTINCT icao24) AS aircraft,
       sum(latitude) / count(*) AS center_lat,
       sum(longitude) / count(*) AS center_lon
FROM m GROUP BY label
