-- Hourly traffic per origin country on event time (last_contact).
WITH f AS (SELECT *, CAST(floor(last_contact / 3600) * 3600 AS BIGINT) AS ws,
                  CASE WHEN NOT isnan(baro_altitude) THEN baro_altitude END AS alt,
                  CASE WHEN NOT isnan(velocity) THEN velocity END AS spd
           FROM flight WHERE last_contact IS NOT NULL)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end, origin_country,
       count(*) AS flight_count,
       sum(alt) / nullif(count(alt), 0) AS avg_altitude,
       sum(spd) / nullif(count(spd), 0) AS avg_speed,
       count(*) FILTER (WHERE on_ground) AS grounded_count,
       count(*) FILTER (WHERE NOT on_ground) AS airborne_count,
       TIMESTAMPTZ '2025-06-01 00:00:00+00' AS processing_time
FROM f GROUP BY ws, origin_country
