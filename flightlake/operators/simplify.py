"""Track simplification in space and time.

A path keeps its first and last position.  Between two neighbouring kept
positions every other one is compared with where the aircraft would have been at
that second on a straight, even way between them; the furthest is kept too if it
is off by more than the tolerance, and both halves are looked at again.

Each half only needs the positions between its ends.  So long paths, such as that
of a transponder that never stops, are first split by aggregation, in rounds that
spread one path over many tasks; only stretches of a bounded number of positions
are gathered as arrays and finished within a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions import EARTH_RADIUS_KM, haversine_km, to_ts
from flightlake.operators.sequence import DEFAULT_BUCKET_SECONDS
from flightlake.operators.tracks import positions, with_start
from flightlake.session import checkpoint_root

#: Positions of one stretch that are gathered in a task.
GATHERED_POSITIONS = 20_000
_STRETCH = ["icao24", "path", "begin"]


def kept_positions(t: np.ndarray, lat: np.ndarray, lon: np.ndarray, at: np.ndarray, tolerance_km: float) -> np.ndarray:
    """Which positions to keep; stretch i runs from ``at[i]`` to ``at[i + 1]``.

    All stretches are halved together, level by level.
    """
    kept = np.zeros(len(t), bool)
    first, last = at[:-1], at[1:] - 1
    kept[first] = kept[last] = True
    while True:
        longer = last - first > 1
        first, last = first[longer], last[longer]
        if not len(first):
            return kept
        sizes = last - first - 1
        start = np.cumsum(sizes) - sizes
        inner = np.arange(sizes.sum()) + np.repeat(first + 1 - start, sizes)
        a, b = np.repeat(first, sizes), np.repeat(last, sizes)
        part = (t[inner] - t[a]) / (t[b] - t[a])
        off = _km(lat[a] + (lat[b] - lat[a]) * part, lon[a] + (lon[b] - lon[a]) * part, lat[inner], lon[inner])
        furthest = np.maximum.reduceat(off, start)
        ties = np.flatnonzero(off == np.repeat(furthest, sizes))
        split = inner[ties[np.searchsorted(ties, start)]]
        over = furthest > tolerance_km
        kept[split[over]] = True
        first, last = np.concatenate((first[over], split[over])), np.concatenate((split[over], last[over]))


def _km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    p1, p2 = np.radians(lat1), np.radians(lat2)
    half = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return np.nan_to_num(2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(half))))


def _ends(rows: DataFrame) -> DataFrame:
    """First and last position of each stretch, and how many lie between."""
    place = F.struct("last_contact", "latitude", "longitude")
    return rows.groupBy(*_STRETCH).agg(F.min(place).alias("a"), F.max(place).alias("b"), F.count("*").alias("n"))


def _split_long(rows: DataFrame, tolerance_km: float, most: int) -> DataFrame:
    """Split stretches of more than ``most`` positions at those that are kept.

    ``begin`` names a row's stretch by the kept position at its start, which
    belongs to the stretch before it too.  Stretches without a kept position
    between their ends shrink to the two ends.
    """
    while True:
        long = _ends(rows).where(F.col("n") > most).drop("n").checkpoint()
        if long.isEmpty():
            return rows
        part = (F.col("last_contact") - F.col("a.last_contact")) / (F.col("b.last_contact") - F.col("a.last_contact"))

        def between(c: str):
            return F.col(f"a.{c}") + (F.col(f"b.{c}") - F.col(f"a.{c}")) * part

        off = haversine_km(between("latitude"), between("longitude"), F.col("latitude"), F.col("longitude"))
        inner = rows.join(long, _STRETCH).where(
            (F.col("last_contact") > F.col("a.last_contact")) & (F.col("last_contact") < F.col("b.last_contact")))
        furthest = inner.groupBy(*_STRETCH).agg(
            F.max(F.struct(off.alias("km"), (-F.col("last_contact")).alias("before"))).alias("top"))
        cuts = long.join(furthest, _STRETCH).select(
            *_STRETCH, F.col("b.last_contact").alias("end"),
            F.when(F.col("top.km") > tolerance_km, -F.col("top.before")).alias("cut")).checkpoint()

        t = F.col("last_contact")
        marked = rows.join(cuts, _STRETCH, "left")
        halves = F.when(F.col("cut").isNull(), F.array("begin")).when(t < F.col("cut"), F.array("begin")).when(
            t > F.col("cut"), F.array("cut")).otherwise(F.array("begin", "cut"))
        rows = marked.where(F.col("end").isNull() | F.col("cut").isNotNull() | t.isin(F.col("begin"), F.col("end"))).withColumn(
            "begin", F.explode(halves)).select(*rows.columns).checkpoint()


def simplified_tracks(spark: SparkSession, dedup: DataFrame, tolerance_km: float = 1.0, gap: int = 1800,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                      gathered_positions: int = GATHERED_POSITIONS) -> DataFrame:
    """The positions of each path that preserve its shape and timing to ``tolerance_km``.

    A path ends where an aircraft is silent for more than ``gap`` seconds.  Of
    equally distant positions the earliest is kept.  Degrees are interpolated as
    stored, without wrapping at the antimeridian.
    """
    checkpoint_root(spark)
    found = with_start(positions(dedup).select("icao24", "last_contact", "latitude", "longitude", "baro_altitude"),
                       gap, "path", bucket_seconds)
    rows = _split_long(found.withColumn("begin", F.col("path")).checkpoint(), tolerance_km, gathered_positions)

    @F.pandas_udf("array<boolean>")
    def keep(t: pd.Series, lat: pd.Series, lon: pd.Series) -> pd.Series:
        at = np.concatenate(([0], np.cumsum([len(x) for x in t])))
        if not len(t):
            return pd.Series([], dtype=object)
        kept = kept_positions(np.concatenate(list(t)), np.concatenate(list(lat)), np.concatenate(list(lon)), at, tolerance_km)
        return pd.Series([kept[i:j] for i, j in zip(at, at[1:])])

    point = F.struct("last_contact", "latitude", "longitude", "baro_altitude")
    stretches = rows.groupBy(*_STRETCH).agg(F.sort_array(F.collect_list(point)).alias("points"))
    marks = keep(*[F.col(f"points.{c}") for c in ("last_contact", "latitude", "longitude")])
    kept = stretches.select("icao24", "path", "begin", F.inline(F.arrays_zip("points", marks.alias("kept")))).where("kept")
    # A position that splits a path starts one stretch and ends another.
    once = (F.col("points.last_contact") == F.col("path")) | (F.col("points.last_contact") != F.col("begin"))
    return kept.where(once).select(
        "icao24", to_ts("path").alias("path_start"), to_ts("points.last_contact").alias("event_time"),
        "points.latitude", "points.longitude", "points.baro_altitude")
