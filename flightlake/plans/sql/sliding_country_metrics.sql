-- Country traffic in one-hour windows starting every 15 minutes.
WITH f AS (SELECT *, CASE WHEN NOT isnan(baro_altitude) THEN baro_altitude END AS alt,
                  CASE WHEN NOT isnan(velocity) THEN velocity END AS spd,
                  CAST(floor(last_contact / 900) * 900 AS BIGINT) AS q
           FROM flight WHERE last_contact IS NOT NULL),
w AS (SELECT f.*, q - 900 * k AS ws FROM f, (SELECT unnest([0, 1, 2, 3]) AS k) AS ks)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end, origin_country,
       count(*) AS flight_count,
       sum(alt) / nullif(count(alt), 0) AS avg_altitude,
       sum(spd) / nullif(count(spd), 0) AS avg_speed,
       count(*) FILTER (WHERE on_ground) AS grounded_count,
       count(*) FILTER (WHERE NOT on_ground) AS airborne_count,
       TIMESTAMPTZ '2025-06-01 00:00:00+00' AS processing_time
FROM w GROUP BY ws, origin_country
