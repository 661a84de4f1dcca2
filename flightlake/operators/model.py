"""Learned anomaly confidence.

The rule score uses fixed limits for every aircraft in every phase.  This
model learns what normal looks like per flight phase instead: for altitude,
speed and vertical rate it fits the 1st, 50th and 99th percentiles of each
phase (approximate percentiles: one distributed pass, bounded memory).  An
observation's deviation on a feature is how far it lies outside
[p1, p99], in units of the distance from the median to that percentile;
its score is the largest deviation over the features and its confidence is
score / (1 + score), which is 0 inside the normal band and tends to 1 far
outside it.  Where a phase has no spread on one side, the spread of all
observations together takes its place, so no value counts as normal merely
because the phase never varied.

The fitted profile has one row per phase, so it is broadcast to score rows
without a shuffle; its size does not grow with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions import finite, to_ts
from flightlake.operators.metrics import flight_phase

FEATURES = {
    "altitude": "baro_altitude",
    "speed": "velocity",
    "vertical_rate": "vertical_rate",
}
QUANTILES = [0.01, 0.5, 0.99]


def fit_profile(flight: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per flight phase: p1, p50 and p99 of each feature (NaN and NULL skipped)."""
    aggs = []
    for name, col in FEATURES.items():
        q = F.percentile_approx(finite(col), QUANTILES, accuracy)
        aggs.append(q.alias(name))
    prof = flight.groupBy(flight_phase().alias("flight_phase")).agg(*aggs)
    cols = ["flight_phase"]
    for name in FEATURES:
        for i, tag in enumerate(("lo", "mid", "hi")):
            cols.append(F.col(name)[i].alias(f"{name}_{tag}"))
    overall = flight.agg(*aggs).first()
    for name in FEATURES:
        lo, mid, hi = overall[name] or (0.0, 0.0, 0.0)
        cols.append(F.lit(float(max(hi - mid, mid - lo)) or 1.0).alias(f"{name}_spread"))
    return prof.select(*cols)


def _deviation(x: Column, lo: Column, mid: Column, hi: Column, spread: Column) -> Column:
    above = (x - hi) / F.coalesce(F.nullif(hi - mid, F.lit(0.0)), spread)
    below = (lo - x) / F.coalesce(F.nullif(mid - lo, F.lit(0.0)), spread)
    return F.when(x.isNotNull(), F.greatest(F.lit(0.0), above, below))


def score(flight: DataFrame, profile: DataFrame, detection_time: dt.datetime) -> DataFrame:
    """Every observation with its learned anomaly score and confidence."""
    rows = flight.withColumn("flight_phase", flight_phase())
    joined = rows.join(F.broadcast(profile), "flight_phase", "left")
    devs = {name: _deviation(finite(col), F.col(f"{name}_lo"), F.col(f"{name}_mid"),
                             F.col(f"{name}_hi"), F.col(f"{name}_spread"))
            for name, col in FEATURES.items()}
    s = F.greatest(*devs.values())
    top = F.lit(None).cast("string")
    for name, d in reversed(list(devs.items())):
        top = F.when((d == s) & (s > 0), F.lit(name)).otherwise(top)
    return joined.select(
        "icao24", "callsign", "origin_country", to_ts("last_contact").alias("timestamp"),
        "flight_phase", F.col("baro_altitude").alias("altitude"),
        F.col("velocity").alias("speed"), "vertical_rate",
        F.coalesce(s, F.lit(0.0)).alias("score"),
        (F.coalesce(s, F.lit(0.0)) / (F.coalesce(s, F.lit(0.0)) + 1)).alias("confidence"),
        top.alias("top_feature"),
        F.lit(detection_time).cast("timestamp").alias("detection_time"))


def save_profile(profile: DataFrame, path: str) -> None:
    """Keep a fitted profile (a handful of rows) so later runs and streams
    score against the same normal ranges."""
    profile.coalesce(1).write.mode("errorifexists").parquet(path)


def load_profile(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)
