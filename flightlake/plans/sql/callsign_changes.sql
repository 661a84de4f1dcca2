-- Each change of broadcast callsign per aircraft.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
k AS (SELECT * REPLACE (lower(trim(icao24, (SELECT c FROM ws))) AS icao24),
             icao24 AS raw_icao24 FROM flight),
d AS (SELECT * FROM k
      WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY icao24, last_contact
                                 ORDER BY ingestion_timestamp, event_id,
                                          raw_icao24 NULLS LAST, callsign NULLS LAST) = 1),
c AS (SELECT icao24, last_contact, upper(trim(callsign, (SELECT c FROM ws))) AS cs FROM d),
l AS (SELECT *, lag(cs) OVER (PARTITION BY icao24 ORDER BY last_contact) AS pcs
      FROM c WHERE cs IS NOT NULL AND cs <> '')
SELECT icao24, to_timestamp(last_contact) AS changed_at, pcs AS old_callsign, cs AS new_callsign
FROM l WHERE pcs IS NOT NULL AND pcs <> cs
