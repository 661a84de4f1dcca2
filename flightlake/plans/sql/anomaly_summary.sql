-- Daily anomaly records per country and rule.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
r AS (
SELECT icao24, callsign, origin_country, last_contact, baro_altitude, velocity, vertical_rate,
       'high_altitude' AS anomaly_type, least(1.0, 0.5 + (baro_altitude - 15000) / 15000) AS confidence
FROM flight WHERE baro_altitude > 15000 AND NOT isnan(baro_altitude)
UNION ALL
SELECT icao24, callsign, origin_country, last_contact, baro_altitude, velocity, vertical_rate,
       'overspeed', least(1.0, 0.5 + (velocity - 340) / 340)
FROM flight WHERE velocity > 340 AND NOT isnan(velocity)
UNION ALL
SELECT icao24, callsign, origin_country, last_contact, baro_altitude, velocity, vertical_rate,
       'extreme_vertical_rate', least(1.0, 0.5 + (abs(vertical_rate) - 25) / 25)
FROM flight WHERE abs(vertical_rate) > 25 AND NOT isnan(vertical_rate))
SELECT DATE '1970-01-01' + CAST(floor(last_contact / 86400) AS INTEGER) AS day,
       origin_country, anomaly_type, count(*) AS records,
       count(DISTINCT lower(trim(icao24, (SELECT c FROM ws)))) AS aircraft,
       max(confidence) AS max_confidence
FROM r WHERE last_contact IS NOT NULL GROUP BY 1, 2, 3
