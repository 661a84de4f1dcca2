"""Observation metrics: units, flight phase and anomaly flag.

Turns landed observations (``flight``) into ``flight_metrics`` rows.  The
thresholds are parameters with the defaults below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions import finite
from flightlake.schemas import FLIGHT_METRICS_SCHEMA

# Anomaly rule limits: barometric altitude in metres, speed in m/s, vertical
# rate magnitude in m/s.
ALTITUDE_LIMIT_M = 15000.0
SPEED_LIMIT_MS = 340.0
VERTICAL_RATE_LIMIT_MS = 25.0
# Vertical rate above which a flight climbs (below its negative: descends).
PHASE_RATE_MS = 2.5

REQUIRED_FOR_METRICS = ("event_id", "icao24")


def altitude_km(baro_altitude: Column | str = "baro_altitude") -> Column:
    return finite(baro_altitude) / 1000


def speed_kmh(velocity: Column | str = "velocity") -> Column:
    return finite(velocity) * 3.6


def flight_phase(on_ground: str = "on_ground", vertical_rate: str = "vertical_rate",
                 rate: float = PHASE_RATE_MS) -> Column:
    """First match: ground, unknown (no rate), climb, descent, else cruise."""
    vr = finite(vertical_rate)
    return (F.when(F.col(on_ground), "ground")
            .when(vr.isNull(), "unknown")
            .when(vr > rate, "climb")
            .when(vr < -rate, "descent")
            .otherwise("cruise"))


def anomaly_rules(altitude_limit: float = ALTITUDE_LIMIT_M,
                  speed_limit: float = SPEED_LIMIT_MS,
                  rate_limit: float = VERTICAL_RATE_LIMIT_MS) -> list[tuple[str, Column, float]]:
    """(rule name, measured value, limit); NaN values are NULL and never fire."""
    return [
        ("high_altitude", finite("baro_altitude"), altitude_limit),
        ("overspeed", finite("velocity"), speed_limit),
        ("extreme_vertical_rate", F.abs(finite("vertical_rate")), rate_limit),
    ]


def is_anomaly(**limits: float) -> Column:
    """True when any rule fires; never NULL."""
    fired = [F.coalesce(x > limit, F.lit(False)) for _, x, limit in anomaly_rules(**limits)]
    out = fired[0]
    for f in fired[1:]:
        out = out | f
    return out


def required_present(columns=REQUIRED_FOR_METRICS) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def to_metrics(flight: DataFrame, processing_time: dt.datetime,
               ingestion_date: Column | None = None) -> DataFrame:
    """One flight_metrics row per flight row (no filtering here).

    ``ingestion_date`` defaults to the row's own text date cast to DATE.
    """
    date_col = ingestion_date if ingestion_date is not None else F.try_to_date(
        F.col("ingestion_date"), "yyyy-MM-dd")
    return flight.select(
        F.col("icao24"),
        F.col("callsign"),
        F.col("origin_country"),
        altitude_km().alias("altitude_km"),
        speed_kmh().alias("speed_kmh"),
        flight_phase().alias("flight_phase"),
        is_anomaly().alias("is_anomaly"),
        date_col.alias("ingestion_date"),
        F.lit(processing_time).cast("timestamp").alias("processing_time"),
        F.col("longitude"),
        F.col("latitude"),
    )


def split_required(flight: DataFrame, valid_date: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) by the required columns and, optionally, a
    parseable ingestion_date.  Rejected rows carry a ``reject_reason``."""
    ok = required_present()
    reason = (F.when(F.col("event_id").isNull(), "missing_event_id")
              .when(F.col("icao24").isNull(), "missing_icao24"))
    if valid_date:
        parsed = F.try_to_date(F.col("ingestion_date"), "yyyy-MM-dd")
        ok = ok & parsed.isNotNull()
        reason = reason.when(parsed.isNull(), "bad_ingestion_date")
    accepted = flight.where(ok)
    rejected = flight.where(~ok).withColumn("reject_reason", reason)
    return accepted, rejected


def daily_metrics(flight: DataFrame, run_date: dt.date, processing_time: dt.datetime) -> DataFrame:
    """Metrics rows of one ingestion date; rows missing a required column
    are left out (see ``split_required`` for the quarantined side)."""
    day = flight.where(F.col("ingestion_date") == F.lit(run_date.isoformat()))
    accepted, _ = split_required(day)
    return to_metrics(accepted, processing_time, F.lit(run_date))


def backfill_metrics(flight: DataFrame, processing_time: dt.datetime) -> DataFrame:
    """Metrics rows for every ingestion date, rows with a bad date rejected."""
    accepted, _ = split_required(flight, valid_date=True)
    return to_metrics(accepted, processing_time)


def conform_metrics(df: DataFrame) -> DataFrame:
    """Project to the flight_metrics column order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in FLIGHT_METRICS_SCHEMA.fields])
