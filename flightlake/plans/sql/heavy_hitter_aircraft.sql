-- Per UTC day, aircraft with at least 1% of that day's rows (exact counts).
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
f AS (SELECT DATE '1970-01-01' + CAST(floor(last_contact / 86400) AS INTEGER) AS day,
             lower(trim(icao24, (SELECT c FROM ws))) AS ac
      FROM flight WHERE last_contact IS NOT NULL),
g AS (SELECT day, ac AS icao24, count(*) AS observations FROM f
      WHERE ac IS NOT NULL AND ac <> '' GROUP BY 1, 2)
SELECT day, icao24, observations FROM g
QUALIFY observations >= 0.01 * sum(observations) OVER (PARTITION BY day)
