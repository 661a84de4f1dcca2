-- Daily feed health from landed snapshots (copies of a snapshot_id once).
WITH p AS (SELECT * FROM snapshots QUALIFY row_number() OVER (PARTITION BY snapshot_id) = 1),
x AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000) AS INTEGER) AS day,
         snapshot_id, fetched_at, http_status = 200 AS ok,
         CASE WHEN json_valid(body) AND json_type(body, '$.states') = 'ARRAY'
              THEN CAST(json_extract(body, '$.states') AS JSON[]) END AS states
  FROM p),
y AS (
  SELECT *, CASE WHEN ok THEN coalesce(len(states), 0) = 0 END AS is_empty,
         CASE WHEN ok THEN coalesce(len(list_filter(states, lambda v: json_type(v) = 'ARRAY'
                                                    AND json_array_length(v) > 0)), 0) END AS n_vec
  FROM x),
g AS (
  SELECT day, max(gap) AS max_gap_s FROM (
    SELECT day, floor((epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY day ORDER BY fetched_at)) / 1000000) AS gap
    FROM y WHERE ok) GROUP BY day)
SELECT y.day, count(*) AS polls, count(*) FILTER (WHERE NOT ok) AS failed,
       count(*) FILTER (WHERE is_empty) AS empty, coalesce(sum(n_vec), 0) AS vectors,
       CAST(max(g.max_gap_s) AS BIGINT) AS max_gap_s
FROM y LEFT JOIN g ON y.day = g.day GROUP BY y.day
