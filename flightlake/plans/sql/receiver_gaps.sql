-- Silences longer than an hour between contacts heard by each receiver.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
k AS (SELECT * REPLACE (lower(trim(icao24, (SELECT c FROM ws))) AS icao24),
             icao24 AS raw_icao24 FROM flight),
d AS (SELECT * FROM k
      WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY icao24, last_contact
                                 ORDER BY ingestion_timestamp, event_id,
                                          raw_icao24 NULLS LAST, sensors NULLS LAST) = 1),
h AS (SELECT DISTINCT sensor_id, last_contact FROM (
        SELECT unnest(list_distinct(sensors)) AS sensor_id, last_contact FROM d
        WHERE sensors IS NOT NULL) WHERE sensor_id IS NOT NULL),
g AS (SELECT sensor_id, last_contact,
             lag(last_contact) OVER (PARTITION BY sensor_id ORDER BY last_contact) AS pt
      FROM h)
SELECT sensor_id, to_timestamp(pt) AS silent_from, to_timestamp(last_contact) AS heard_again,
       last_contact - pt AS gap_seconds
FROM g WHERE last_contact - pt > 3600
