-- Country summaries of every date, straight from the feed's snapshots.
WITH s AS (SELECT DISTINCT ON (snapshot_id) fetched_at, body FROM snapshots
           WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
v AS (SELECT fetched_at, unnest(json_extract(body, '$.states[*]')) AS a FROM s),
f AS (
  SELECT CAST(fetched_at AS DATE) AS flight_date,
         CASE WHEN json_type(a, '$[0]') NOT IN ('NULL', 'ARRAY', 'OBJECT') THEN json_extract_string(a, '$[0]') END AS icao24,
         CASE WHEN json_type(a, '$[2]') NOT IN ('NULL', 'ARRAY', 'OBJECT') THEN json_extract_string(a, '$[2]') END AS origin_country,
         CASE WHEN json_type(a, '$[7]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(a, '$[7]') AS DOUBLE) END AS alt,
         CASE WHEN json_type(a, '$[9]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(a, '$[9]') AS DOUBLE) END AS spd
  FROM v WHERE json_type(a) = 'ARRAY' AND json_array_length(a) >= 17)
SELECT origin_country, flight_date, count(DISTINCT icao24) AS unique_aircraft, count(*) AS total_flights,
       avg(alt / 1000) FILTER (WHERE NOT isnan(alt)) AS avg_altitude_km, avg(spd * 3.6) FILTER (WHERE NOT isnan(spd)) AS avg_speed_kmh
FROM f WHERE icao24 IS NOT NULL
GROUP BY origin_country, flight_date
