-- Per callsign: legs, aircraft, active days, mean leg minutes and top altitude.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
k AS (SELECT * REPLACE (lower(trim(icao24, (SELECT c FROM ws))) AS icao24),
             icao24 AS raw_icao24 FROM flight),
d AS (SELECT * FROM k
      WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY icao24, last_contact
                                 ORDER BY ingestion_timestamp, event_id,
                                          raw_icao24 NULLS LAST, callsign NULLS LAST, baro_altitude NULLS LAST) = 1),
c AS (SELECT icao24, last_contact, baro_altitude,
             nullif(upper(trim(callsign, (SELECT c FROM ws))), '') AS cs,
             CASE WHEN lag(last_contact) OVER w IS NULL
                    OR last_contact - lag(last_contact) OVER w > 1800 THEN 1 ELSE 0 END AS opens
      FROM d WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact)),
l AS (SELECT *, sum(opens) OVER (PARTITION BY icao24 ORDER BY last_contact) AS leg FROM c),
stats AS (SELECT icao24, leg, min(last_contact) AS s, max(last_contact) AS e, count(*) AS n,
                 max(CASE WHEN NOT isnan(baro_altitude) THEN baro_altitude END) AS alt
          FROM l GROUP BY icao24, leg),
votes AS (SELECT icao24, leg, cs, count(*) AS v FROM l WHERE cs IS NOT NULL GROUP BY ALL),
top AS (SELECT icao24, leg, cs FROM votes
        QUALIFY row_number() OVER (PARTITION BY icao24, leg ORDER BY v DESC, cs) = 1),
fl AS (
SELECT stats.icao24, to_timestamp(s) AS leg_start, to_timestamp(e) AS leg_end,
       n AS observations, alt AS max_altitude, top.cs AS callsign
FROM stats LEFT JOIN top USING (icao24, leg)),
named AS (SELECT * FROM fl WHERE callsign IS NOT NULL)
SELECT callsign, count(*) AS legs, count(DISTINCT icao24) AS aircraft,
       count(DISTINCT DATE '1970-01-01' + CAST(floor(epoch(leg_start) / 86400) AS INTEGER)) AS active_days,
       sum((epoch(leg_end) - epoch(leg_start)) / 60.0) / count(*) AS avg_leg_minutes,
       sum(max_altitude) / nullif(count(max_altitude), 0) AS avg_max_altitude
FROM named GROUP BY callsign
