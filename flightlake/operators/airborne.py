"""How many aircraft are in the air at the same moment.

Every aircraft's time in the air is a set of changes: one more at the second it
appears, one fewer after the last one.  Changes are summed per second, so busy
aircraft and busy hours cost no more than quiet ones; within an hour a running
sum over at most 3,601 seconds gives the count, starting from what the hours
before it left in the air.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import has_date, to_ts
from flightlake.operators.sequence import DEFAULT_BUCKET_SECONDS, with_previous


def peak_airborne(dedup: DataFrame, max_gap: int = 1800,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per UTC hour with traffic: the most aircraft in the air at one second, and
    the first second with that number.

    An aircraft is in the air at its observations off the ground, and between two
    consecutive ones that are at most ``max_gap`` seconds apart.
    """
    rows = dedup.where(F.col("on_ground").isNotNull() & has_date("last_contact")).select(
        "icao24", "last_contact", "on_ground")
    air = with_previous(rows, ["on_ground"], bucket_seconds=bucket_seconds).where(~F.col("on_ground"))
    t, before = F.col("last_contact"), F.col("prev_last_contact")
    went_on = F.coalesce(~F.col("prev_on_ground") & (t - before <= max_gap), F.lit(False))
    # Going on cancels the end that the earlier observation left a second after it.
    starts = F.struct(F.when(went_on, before + 1).otherwise(t).alias("t"), F.lit(1).alias("change"))
    ends = F.struct((t + 1).alias("t"), F.lit(-1).alias("change"))
    changes = air.select(F.inline(F.array(starts, ends))).groupBy("t").agg(F.sum("change").alias("change"))

    # One row per hour: what is in the air when it starts, also for the hours
    # without a change that follow.
    hour = F.floor(F.col("t") / 3600)
    by_hour = Window.orderBy("hour")
    hours = changes.groupBy(hour.alias("hour")).agg(F.sum("change").alias("net")).select(
        "hour", "net", F.sum("net").over(by_hour).alias("after"), F.lead("hour").over(by_hour).alias("next"))
    quiet = F.when(F.col("after") > 0, F.col("next") - 1).otherwise(F.col("hour"))
    carried = hours.select("hour", "net", "after", F.explode(F.sequence("hour", quiet)).alias("h")).select(
        (F.col("h") * 3600).alias("t"),
        (F.col("after") - F.when(F.col("h") == F.col("hour"), F.col("net")).otherwise(0)).alias("change"))

    running = Window.partitionBy("hour").orderBy("t")
    counts = changes.unionByName(carried).withColumn("hour", hour).withColumn("aircraft", F.sum("change").over(running))
    peak = F.max(F.struct("aircraft", (-F.col("t")).alias("before"))).alias("peak")
    return counts.groupBy("hour").agg(peak).where("peak.aircraft > 0").select(
        to_ts(F.col("hour") * 3600).alias("hour_start"), F.col("peak.aircraft").alias("peak_aircraft"),
        to_ts(-F.col("peak.before")).alias("peak_time"))
