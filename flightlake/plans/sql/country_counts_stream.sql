-- Totals per origin country over all observations.
SELECT origin_country, count(*) AS observations,
       count(*) FILTER (WHERE on_ground) AS grounded,
       count(*) FILTER (WHERE NOT on_ground) AS airborne,
       to_timestamp(max(last_contact)) AS latest_contact
FROM flight GROUP BY origin_country
