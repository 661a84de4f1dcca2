"""Declared schemas of every table the jobs read or write.

The state vector is the unit of data: one observation of one aircraft, with
17 nullable columns in a fixed order.  Feed snapshots carry it as a
positional array in this same order; topic messages carry it as a JSON object
with these names.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DataType, DateType,
                               DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# The 17 state-vector fields, in feed position order 0..16.
STATE_FIELDS: list[tuple[str, DataType]] = [
    ("icao24", StringType()),
    ("callsign", StringType()),
    ("origin_country", StringType()),
    ("time_position", LongType()),
    ("last_contact", LongType()),
    ("longitude", DoubleType()),
    ("latitude", DoubleType()),
    ("baro_altitude", DoubleType()),
    ("on_ground", BooleanType()),
    ("velocity", DoubleType()),
    ("true_track", DoubleType()),
    ("vertical_rate", DoubleType()),
    ("sensors", ArrayType(IntegerType())),
    ("geo_altitude", DoubleType()),
    ("squawk", StringType()),
    ("spi", BooleanType()),
    ("position_source", IntegerType()),
]
STATE_COLUMNS = [name for name, _ in STATE_FIELDS]


def _struct(fields: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STATE_SCHEMA = _struct(STATE_FIELDS)

STAMP_FIELDS = [
    ("ingestion_timestamp", LongType()),
    ("ingestion_date", StringType()),
    ("ingestion_hour", StringType()),
]

# Landed observations: the state vector plus a landing id and arrival stamps.
FLIGHT_SCHEMA = _struct([("event_id", StringType())] + STATE_FIELDS + STAMP_FIELDS)

# Warehouse copy of flight: drops sensors, squawk, spi, position_source and
# types ingestion_date as DATE.
RAW_FLIGHTS_DROPPED = ("sensors", "squawk", "spi", "position_source")
RAW_FLIGHTS_SCHEMA = _struct(
    [("event_id", StringType())]
    + [f for f in STATE_FIELDS if f[0] not in RAW_FLIGHTS_DROPPED]
    + [("ingestion_timestamp", LongType()), ("ingestion_date", DateType()),
       ("ingestion_hour", StringType())])
RAW_FLIGHTS_REQUIRED = ("event_id", "icao24")
RAW_FLIGHTS_CLUSTERING = ("origin_country", "icao24")

# One row per observation and load, in km and km/h, with phase and anomaly
# flag, plus the coordinates the quality contract needs.
FLIGHT_METRICS_SCHEMA = _struct([
    ("icao24", StringType()),
    ("callsign", StringType()),
    ("origin_country", StringType()),
    ("altitude_km", DoubleType()),
    ("speed_kmh", DoubleType()),
    ("flight_phase", StringType()),
    ("is_anomaly", BooleanType()),
    ("ingestion_date", DateType()),
    ("processing_time", TimestampType()),
    ("longitude", DoubleType()),
    ("latitude", DoubleType()),
])

COUNTRY_METRICS_SCHEMA = _struct([
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("origin_country", StringType()),
    ("flight_count", LongType()),
    ("avg_altitude", DoubleType()),
    ("avg_speed", DoubleType()),
    ("grounded_count", LongType()),
    ("airborne_count", LongType()),
    ("processing_time", TimestampType()),
])

ANOMALY_SCHEMA = _struct([
    ("icao24", StringType()),
    ("callsign", StringType()),
    ("origin_country", StringType()),
    ("timestamp", TimestampType()),
    ("altitude", DoubleType()),
    ("speed", DoubleType()),
    ("vertical_rate", DoubleType()),
    ("anomaly_type", StringType()),
    ("confidence", DoubleType()),
    ("detection_time", TimestampType()),
])

COUNTRY_SUMMARY_SCHEMA = _struct([
    ("origin_country", StringType()),
    ("flight_date", DateType()),
    ("unique_aircraft", LongType()),
    ("total_flights", LongType()),
    ("avg_altitude_km", DoubleType()),
    ("avg_speed_kmh", DoubleType()),
])

# Columns a flight_metrics table must have, with exact types, to pass the
# quality run's schema check.
QUALITY_CONTRACT: list[tuple[str, str]] = [
    ("icao24", "string"),
    ("callsign", "string"),
    ("origin_country", "string"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("altitude_km", "double"),
    ("speed_kmh", "double"),
    ("ingestion_date", "date"),
]

# Topic records as a message-broker source delivers them.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])

SNAPSHOT_SCHEMA = _struct([
    ("snapshot_id", LongType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
])

LANDED_FILES_SCHEMA = _struct([
    ("path", StringType()),
    ("modificationTime", TimestampType()),
    ("length", LongType()),
])

_NAMED = {
    "state": STATE_SCHEMA,
    "flight": FLIGHT_SCHEMA,
    "raw_flights": RAW_FLIGHTS_SCHEMA,
    "flight_metrics": FLIGHT_METRICS_SCHEMA,
    "country_metrics": COUNTRY_METRICS_SCHEMA,
    "anomaly": ANOMALY_SCHEMA,
    "country_summary": COUNTRY_SUMMARY_SCHEMA,
    "messages": MESSAGE_SCHEMA,
    "snapshots": SNAPSHOT_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
}


def schema_for(name: str) -> StructType:
    """Look a schema up by table name; unknown names raise ``KeyError``."""
    try:
        return _NAMED[name]
    except KeyError:
        raise KeyError(f"no schema named {name!r}; known: {sorted(_NAMED)}") from None


def conform(df, schema: StructType):
    """Project ``df`` to ``schema``: its column order and types, with any
    missing column as a typed NULL."""
    from pyspark.sql import functions as F
    have = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in have
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])
