"""Feed and topic health: poll coverage, partition lag, ingest reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.operators.decode import decode_messages, snapshot_states


def _ts_day(ts: str):
    """UTC calendar date of a TIMESTAMP, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


def snapshot_coverage(snapshots: DataFrame) -> DataFrame:
    """Per UTC day of fetched_at: polls, failed, empty, vectors delivered and
    the longest gap in whole seconds between successful polls."""
    states = snapshot_states("body")
    ok = F.col("http_status") == 200
    items = F.filter(states, lambda v: v.isNotNull() & (F.size(v) > 0))
    # Vectors are counted before copies are removed, so bodies are not shuffled.
    per = snapshots.select(
        _ts_day("fetched_at").alias("day"), "snapshot_id", "fetched_at", ok.alias("_ok"),
        F.when(ok, F.coalesce(F.size(states), F.lit(-1)) <= 0).alias("_empty"),
        F.when(ok, F.coalesce(F.size(items), F.lit(0))).alias("_vectors")).dropDuplicates(["snapshot_id"])
    w = Window.partitionBy("day").orderBy("fetched_at")
    succ = per.where("_ok").select(
        "day", F.floor((F.unix_micros("fetched_at") - F.lag(F.unix_micros("fetched_at")).over(w))
                       / 1_000_000).alias("_gap"))
    gaps = succ.groupBy("day").agg(F.max("_gap").alias("max_gap_s"))
    counts = per.groupBy("day").agg(
        F.count(F.lit(1)).alias("polls"), F.count_if(~F.col("_ok")).alias("failed"),
        F.count_if(F.col("_empty")).alias("empty"),
        F.coalesce(F.sum("_vectors"), F.lit(0)).cast("bigint").alias("vectors"))
    return counts.join(gaps, "day", "left").select(
        "day", "polls", "failed", "empty", "vectors", F.col("max_gap_s").cast("bigint"))


def topic_partition_lag(messages: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Per topic partition and UTC hour of record time: records, decodable
    ones, late ones, largest lag behind last_contact and the offset range."""
    d = decode_messages(messages, keep=["partition", "offset", "timestamp"])
    ok = F.col("icao24").isNotNull()
    # An absurd contact time must not overflow; its lag is then unknown.
    lag_s = F.try_subtract(F.unix_seconds("timestamp"), F.col("last_contact"))
    part = F.pmod(F.unix_micros("timestamp"), F.lit(1_000_000)) > 0
    late = ok & ((lag_s > late_seconds) | ((lag_s == late_seconds) & part))
    return (d.groupBy("partition",
                      F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
                      .alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(ok).alias("decodable"),
                 F.count_if(late).alias("late"),
                 F.max(F.when(ok, lag_s)).alias("max_lag_s"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))


def ingest_reconciliation(messages: DataFrame, flight: DataFrame) -> DataFrame:
    """Per UTC day: decodable messages carried vs observations landed."""
    carried = (decode_messages(messages, keep=["timestamp"])
               .where(F.col("icao24").isNotNull())
               .groupBy(_ts_day("timestamp").alias("day"))
               .agg(F.count(F.lit(1)).alias("message_rows")))
    landed = (flight.groupBy(F.try_to_date("ingestion_date", "yyyy-MM-dd").alias("day"))
              .agg(F.count(F.lit(1)).alias("landed_rows"))
              .where(F.col("day").isNotNull()))
    joined = carried.join(landed, "day", "full_outer")
    return joined.select(
        "day", F.coalesce("message_rows", F.lit(0)).alias("message_rows"),
        F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"),
        (F.coalesce("landed_rows", F.lit(0)) - F.coalesce("message_rows", F.lit(0)))
        .alias("difference"))
