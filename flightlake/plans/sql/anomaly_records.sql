-- One record per observation and broken rule, detected at 2025-06-01 00:00 UTC.
WITH r AS (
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
SELECT icao24, callsign, origin_country, to_timestamp(last_contact) AS timestamp,
       baro_altitude AS altitude, velocity AS speed, vertical_rate, anomaly_type, confidence,
       TIMESTAMPTZ '2025-06-01 00:00:00+00' AS detection_time
FROM r
