-- flight rows conformed to raw_flights; rows missing event_id or icao24 left out.
SELECT event_id, icao24, callsign, origin_country, time_position, last_contact, longitude,
       latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude,
       ingestion_timestamp, try_strptime(ingestion_date, '%Y-%m-%d')::DATE AS ingestion_date,
       ingestion_hour
FROM flight WHERE event_id IS NOT NULL AND icao24 IS NOT NULL
