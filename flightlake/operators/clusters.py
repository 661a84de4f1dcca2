"""Airport clusters: connected components of busy ground cells.

Ground fixes are counted per 0.01-degree cell; cells with enough fixes are
vertices, and cells touching by side or corner are joined.  Components are
found by star contraction over the cell graph, in a number of rounds that
grows with the logarithm of a component's size; no cell list is ever gathered
in one place.  The final label of a cell is the smallest cell
(by latitude index, then longitude index) of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions import finite, has_date, hour_start, utc_day
from flightlake.operators.components import connected_components
from flightlake.session import checkpoint_root


def _ground_fixes(dedup: DataFrame) -> DataFrame:
    return (dedup.where(F.col("on_ground") & finite("latitude").isNotNull()
                        & finite("longitude").isNotNull()
                        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
            .select("icao24", "latitude", "longitude",
                    F.floor(F.col("latitude") * 100).alias("lat_i"),
                    F.floor(F.col("longitude") * 100).alias("lon_i")))


def _fixes_per_cell(spark: SparkSession, dedup: DataFrame) -> DataFrame:
    """Ground fixes summed per cell and aircraft, checkpointed: the edges, the
    labels and the statistics all read these few rows."""
    checkpoint_root(spark)
    return _ground_fixes(dedup).groupBy("lat_i", "lon_i", "icao24").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("latitude").alias("_lat"), F.sum("longitude").alias("_lon")).checkpoint()


def _busy_cells(per_cell: DataFrame, min_obs: int) -> DataFrame:
    return per_cell.groupBy("lat_i", "lon_i").agg(F.sum("_n").alias("_n")).where(
        F.col("_n") >= min_obs).select("lat_i", "lon_i")


def _cell_id(lat_i, lon_i):
    """Cells in order of latitude, then longitude, as one number."""
    return (lat_i * 100_000 + lon_i).cast("bigint")


def connected_cells(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """(lat_i, lon_i, label) where label = struct of the smallest cell of the
    8-connected component holding the cell."""
    ahead = F.array(*[F.struct(F.lit(a).alias("da"), F.lit(b).alias("db"))
                      for a, b in ((0, 1), (1, -1), (1, 0), (1, 1))])
    near = cells.select("lat_i", "lon_i", F.explode(ahead).alias("_o")).select(
        _cell_id(F.col("lat_i"), F.col("lon_i")).alias("a"),
        _cell_id(F.col("lat_i") + F.col("_o.da"), F.col("lon_i") + F.col("_o.db")).alias("b"))
    ids = cells.select("lat_i", "lon_i", _cell_id(F.col("lat_i"), F.col("lon_i")).alias("node"))
    links = near.join(ids.select(F.col("node").alias("b")), "b").select("a", "b")
    low = F.coalesce("component", "node")
    lon = F.pmod(low + 50_000, F.lit(100_000)) - 50_000
    return ids.join(connected_components(links), "node", "left").select(
        "lat_i", "lon_i", F.struct(((low - lon) / 100_000).cast("bigint").alias("a"), lon.alias("b")).alias("label"))


def _key(label):
    return F.concat_ws("_", label["a"].cast("string"), label["b"].cast("string"))


def cluster_cells(spark: SparkSession, dedup: DataFrame, min_obs: int = 20) -> DataFrame:
    """(lat_i, lon_i, cluster_key) for every busy ground cell."""
    labels = connected_cells(spark, _busy_cells(_fixes_per_cell(spark, dedup), min_obs))
    return labels.select("lat_i", "lon_i", _key(F.col("label")).alias("cluster_key"))


def _movements(dedup: DataFrame, bucket_seconds: int) -> DataFrame:
    """Changes of the on-ground flag between consecutive observations, each with
    the cell of its on-ground fix (the earlier one for a take-off, the later
    one for a landing); changes without a usable position are left out."""
    from flightlake.operators.sequence import with_previous
    rows = dedup.where(F.col("on_ground").isNotNull()).select(
        "icao24", "last_contact", "on_ground", "latitude", "longitude")
    p = with_previous(rows, ["on_ground", "latitude", "longitude"],
                      bucket_seconds=bucket_seconds)
    takeoff = F.col("prev_on_ground")
    return (p.where((F.col("prev_on_ground") != F.col("on_ground")) & has_date("last_contact"))
            .select("icao24", "last_contact", takeoff.alias("takeoff"),
                    F.when(takeoff, F.col("prev_latitude")).otherwise(F.col("latitude")).alias("lat"),
                    F.when(takeoff, F.col("prev_longitude")).otherwise(F.col("longitude")).alias("lon"))
            .where(finite("lat").isNotNull() & finite("lon").isNotNull()
                   & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
            .select("icao24", "last_contact", "takeoff", F.floor(F.col("lat") * 100).alias("lat_i"),
                    F.floor(F.col("lon") * 100).alias("lon_i")))


def airport_traffic_daily(spark: SparkSession, dedup: DataFrame, min_obs: int = 20,
                          bucket_seconds: int = 900) -> DataFrame:
    """Take-offs and landings per airport cluster and UTC day of the later
    observation.  Changes outside every cluster are left out."""
    placed = _movements(dedup, bucket_seconds).join(cluster_cells(spark, dedup, min_obs), ["lat_i", "lon_i"])
    return placed.groupBy("cluster_key", utc_day("last_contact").alias("day")).agg(
        F.count_if("takeoff").alias("takeoffs"), F.count_if(~F.col("takeoff")).alias("landings"),
        F.count_distinct("icao24").alias("aircraft"))


def airport_hourly_movements(spark: SparkSession, dedup: DataFrame, min_obs: int = 20,
                             bucket_seconds: int = 900) -> DataFrame:
    """Take-offs, landings and their sum per airport cluster and UTC hour."""
    placed = _movements(dedup, bucket_seconds).join(cluster_cells(spark, dedup, min_obs), ["lat_i", "lon_i"])
    return placed.groupBy("cluster_key", hour_start("last_contact").alias("hour_start")).agg(
        F.count_if("takeoff").alias("takeoffs"), F.count_if(~F.col("takeoff")).alias("landings"),
        F.count(F.lit(1)).alias("movements"))


def airport_routes(spark: SparkSession, dedup: DataFrame, min_obs: int = 20,
                   bucket_seconds: int = 900) -> DataFrame:
    """Flights between airport clusters, one row per origin and destination:
    flights, distinct aircraft and the exact median duration in minutes.

    A flight is a take-off and the same aircraft's next landing; it counts when
    both lie in a cluster, also when it is the same one.  Durations are whole
    seconds, so the median keeps one counter per distinct duration.
    """
    from flightlake.operators.tracks import flights
    cells = cluster_cells(spark, dedup, min_obs)
    placed = flights(dedup, bucket_seconds)
    for end in ("from", "to"):
        at = {c: F.col(f"{end}_{name}") for c, name in (("lat_i", "latitude"), ("lon_i", "longitude"))}
        usable = finite(at["lat_i"]).isNotNull() & finite(at["lon_i"]).isNotNull() & ~((at["lat_i"] == 0) & (at["lon_i"] == 0))
        placed = placed.where(usable).withColumns({c: F.floor(x * 100) for c, x in at.items()}).join(
            cells.withColumnRenamed("cluster_key", end), ["lat_i", "lon_i"]).drop("lat_i", "lon_i")
    return placed.groupBy(F.col("from").alias("origin_key"), F.col("to").alias("destination_key")).agg(
        F.count("*").alias("flights"), F.count_distinct("icao24").alias("aircraft"),
        (F.percentile(F.col("landed") - F.col("took_off"), F.lit(0.5)) / 60).alias("median_minutes"))


def airport_clusters(spark: SparkSession, dedup: DataFrame, min_obs: int = 20) -> DataFrame:
    """One row per cluster of busy ground cells: key, cells, observations,
    distinct aircraft and the mean position of its fixes."""
    per_cell = _fixes_per_cell(spark, dedup)
    labels = connected_cells(spark, _busy_cells(per_cell, min_obs))
    per_aircraft = (per_cell.join(labels, ["lat_i", "lon_i"])
                    .groupBy("label", "icao24")
                    .agg(F.sum("_n").alias("_n"), F.sum("_lat").alias("_lat"),
                         F.sum("_lon").alias("_lon")))
    stats = per_aircraft.groupBy("label").agg(
        F.sum("_n").alias("observations"), F.count("icao24").alias("aircraft"),
        (F.sum("_lat") / F.sum("_n")).alias("center_lat"),
        (F.sum("_lon") / F.sum("_n")).alias("center_lon"))
    cells = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cells"))
    return stats.join(cells, "label").select(
        _key(F.col("label")).alias("cluster_key"), "cells", "observations", "aircraft", "center_lat",
        "center_lon")


def airport_ground_times(spark: SparkSession, dedup: DataFrame, min_obs: int = 20,
                         bucket_seconds: int = 900) -> DataFrame:
    """Per airport cluster: turnarounds (a landing followed by the next
    take-off), distinct aircraft, and mean and longest time on the ground in
    minutes.  A turnaround belongs to the cluster holding its landing fix."""
    from flightlake.operators.tracks import ground_turnarounds
    cells = cluster_cells(spark, dedup, min_obs)
    turns = (ground_turnarounds(dedup, bucket_seconds)
             .where(finite("latitude").isNotNull() & finite("longitude").isNotNull())
             .select("icao24", (F.col("ground_seconds") / 60.0).alias("_min"),
                     F.floor(F.col("latitude") * 100).alias("lat_i"),
                     F.floor(F.col("longitude") * 100).alias("lon_i")))
    return (turns.join(cells, ["lat_i", "lon_i"]).groupBy("cluster_key")
            .agg(F.count(F.lit(1)).alias("turnarounds"),
                 F.count_distinct("icao24").alias("aircraft"),
                 F.avg("_min").alias("avg_ground_minutes"),
                 F.max("_min").alias("max_ground_minutes")))
