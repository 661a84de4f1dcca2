-- Topic records that do not decode to a usable state vector, with the first reason.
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
ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
t AS (
  SELECT dec.*, raw.v,
         (SELECT count(*) FROM (SELECT unnest(json_keys(raw.v)) AS k) AS kk
          WHERE k IN ('icao24', 'callsign', 'origin_country', 'time_position', 'last_contact',
                      'longitude', 'latitude', 'baro_altitude', 'on_ground', 'velocity',
                      'true_track', 'vertical_rate', 'sensors', 'geo_altitude', 'squawk', 'spi',
                      'position_source')) AS n_state
  FROM dec JOIN raw USING ("partition", "offset")),
r AS (
  SELECT "partition", "offset",
    CASE
      WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
      WHEN v IS NULL THEN 'not_object'
      WHEN n_state = 0 THEN 'probe'
      WHEN (json_type(v, '$.time_position') NOT IN ('NULL') AND time_position IS NULL)
        OR (json_type(v, '$.last_contact') NOT IN ('NULL') AND last_contact IS NULL)
        OR (json_type(v, '$.position_source') NOT IN ('NULL') AND position_source IS NULL)
        OR (json_type(v, '$.longitude') NOT IN ('NULL') AND longitude IS NULL)
        OR (json_type(v, '$.latitude') NOT IN ('NULL') AND latitude IS NULL)
        OR (json_type(v, '$.baro_altitude') NOT IN ('NULL') AND baro_altitude IS NULL)
        OR (json_type(v, '$.velocity') NOT IN ('NULL') AND velocity IS NULL)
        OR (json_type(v, '$.true_track') NOT IN ('NULL') AND true_track IS NULL)
        OR (json_type(v, '$.vertical_rate') NOT IN ('NULL') AND vertical_rate IS NULL)
        OR (json_type(v, '$.geo_altitude') NOT IN ('NULL') AND geo_altitude IS NULL)
        OR (json_type(v, '$.on_ground') NOT IN ('NULL') AND on_ground IS NULL)
        OR (json_type(v, '$.spi') NOT IN ('NULL') AND spi IS NULL)
        OR (json_type(v, '$.sensors') NOT IN ('NULL') AND sensors IS NULL)
        OR (json_type(v, '$.icao24') NOT IN ('NULL') AND icao24 IS NULL)
        OR (json_type(v, '$.callsign') NOT IN ('NULL') AND callsign IS NULL)
        OR (json_type(v, '$.origin_country') NOT IN ('NULL') AND origin_country IS NULL)
        OR (json_type(v, '$.squawk') NOT IN ('NULL') AND squawk IS NULL) THEN 'bad_type'
      WHEN icao24 IS NULL OR trim(icao24, (SELECT c FROM ws)) = '' THEN 'no_icao24'
    END AS reason
  FROM t)
SELECT "partition", "offset", reason FROM r WHERE reason IS NOT NULL
