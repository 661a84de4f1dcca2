-- Per UTC day: decodable messages carried vs observations landed.
WITH raw AS (SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0
                          AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                          THEN decode(value) END AS v
        FROM messages),
dec AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN json_type(v, '$.icao24') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(v, '$.icao24') END AS icao24,
         CASE WHEN json_type(v, '$.callsign') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(v, '$.callsign') END AS callsign,
         CASE WHEN json_type(v, '$.origin_country') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(v, '$.origin_country') END AS origin_country,
         CASE WHEN json_type(v, '$.time_position') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.time_position') AS BIGINT) END AS time_position,
         CASE WHEN json_type(v, '$.last_contact') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.last_contact') AS BIGINT) END AS last_contact,
         CASE WHEN json_type(v, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.longitude') AS DOUBLE) END AS longitude,
         CASE WHEN json_type(v, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.latitude') AS DOUBLE) END AS latitude,
         CASE WHEN json_type(v, '$.baro_altitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.baro_altitude') AS DOUBLE) END AS baro_altitude,
         CASE WHEN json_type(v, '$.on_ground') = 'BOOLEAN' THEN CAST(json_extract(v, '$.on_ground') AS BOOLEAN) END AS on_ground,
         CASE WHEN json_type(v, '$.velocity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.velocity') AS DOUBLE) END AS velocity,
         CASE WHEN json_type(v, '$.true_track') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.true_track') AS DOUBLE) END AS true_track,
         CASE WHEN json_type(v, '$.vertical_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.vertical_rate') AS DOUBLE) END AS vertical_rate,
         CASE WHEN json_type(v, '$.sensors') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(v, '$.sensors[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'NULL'))), true) THEN TRY_CAST(json_extract(v, '$.sensors') AS INTEGER[]) END AS sensors,
         CASE WHEN json_type(v, '$.geo_altitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.geo_altitude') AS DOUBLE) END AS geo_altitude,
         CASE WHEN json_type(v, '$.squawk') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(v, '$.squawk') END AS squawk,
         CASE WHEN json_type(v, '$.spi') = 'BOOLEAN' THEN CAST(json_extract(v, '$.spi') AS BOOLEAN) END AS spi,
         CASE WHEN json_type(v, '$.position_source') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.position_source') AS INTEGER) END AS position_source
  FROM raw),
c AS (SELECT DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER) AS day,
             count(*) AS message_rows
      FROM dec WHERE icao24 IS NOT NULL GROUP BY 1),
l AS (SELECT try_strptime(ingestion_date, '%Y-%m-%d')::DATE AS day, count(*) AS landed_rows
      FROM flight GROUP BY 1)
SELECT coalesce(c.day, l.day) AS day, coalesce(message_rows, 0) AS message_rows,
       coalesce(landed_rows, 0) AS landed_rows,
       coalesce(landed_rows, 0) - coalesce(message_rows, 0) AS difference
FROM c FULL OUTER JOIN (SELECT * FROM l WHERE day IS NOT NULL) AS l ON c.day = l.day
