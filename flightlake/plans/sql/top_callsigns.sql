-- The twenty callsigns flown by the most distinct aircraft.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
f AS (SELECT upper(trim(callsign, (SELECT c FROM ws))) AS cs,
             lower(trim(icao24, (SELECT c FROM ws))) AS ac FROM flight),
g AS (SELECT cs AS callsign, count(DISTINCT ac) AS aircraft, count(*) AS observations
      FROM f WHERE cs IS NOT NULL AND cs <> '' GROUP BY cs),
r AS (SELECT *, row_number() OVER (ORDER BY aircraft DESC, observations DESC, callsign) AS rk
      FROM g)
SELECT CAST(rk AS INTEGER) AS rank, callsign, aircraft, observations FROM r WHERE rk <= 20
