-- Per UTC day and position source: rows, distinct aircraft and share of the day.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
g AS (
  SELECT DATE '1970-01-01' + CAST(floor(last_contact / 86400) AS INTEGER) AS day,
         position_source, count(*) AS rows,
         count(DISTINCT lower(trim(icao24, (SELECT c FROM ws)))) AS aircraft
  FROM flight WHERE last_contact IS NOT NULL GROUP BY 1, 2)
SELECT day, position_source, rows, aircraft,
       rows / sum(rows) OVER (PARTITION BY day) AS share
FROM g
