"""Skew-safe "previous row" and running-max lookups along each aircraft's track.

A window partitioned by aircraft alone sends all of one aircraft's rows to
one task; a single busy transponder can hold a large share of the data.
These helpers partition by (aircraft, time bucket) instead, so a busy
aircraft spreads over as many tasks as it has active buckets.  The one row
per bucket that needs a value from an earlier bucket gets it from a small
table of bucket tails (one row per aircraft and active bucket), which is
joined back on the same (aircraft, bucket) partitioning.

Rows must be unique per (key, order) - true after de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 900


def _bucketed(df: DataFrame, order: str, bucket_seconds: int) -> DataFrame:
    return df.withColumn("_bucket", F.floor(F.col(order) / bucket_seconds))


def with_previous(df: DataFrame, cols: list[str], key: str = "icao24",
                  order: str = "last_contact",
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``prev_<c>`` for ``order`` and each of ``cols``: the values of the
    same key's previous row by ``order`` (NULL for its first row)."""
    carried = [order] + [c for c in cols if c != order]
    b = _bucketed(df, order, bucket_seconds)
    w = Window.partitionBy(key, "_bucket").orderBy(order)
    local = b.select("*", *[F.lag(c).over(w).alias(f"_lp_{c}") for c in carried],
                     (F.row_number().over(w) == 1).alias("_first"),
                     F.lead(order).over(w).isNull().alias("_last"))
    # The last row of each bucket, taken from the same window output, so both
    # branches share one shuffle of the input.
    tails = local.where("_last").select(key, "_bucket",
                                        F.struct(*[F.col(c) for c in carried]).alias("_tail"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    prev_tails = tails.select(key, "_bucket", F.lag("_tail").over(wb).alias("_pt"))
    joined = local.join(prev_tails, [key, "_bucket"], "left")
    out = joined.select(
        *[c for c in df.columns],
        *[F.when(F.col("_first"), F.col("_pt")[c]).otherwise(F.col(f"_lp_{c}"))
          .alias(f"prev_{c}") for c in carried])
    return out


def running_max(df: DataFrame, value: str, out: str, key: str = "icao24",
                order: str = "last_contact",
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the largest non-NULL ``value`` over the key's rows up to
    and including this one (by ``order``)."""
    b = _bucketed(df, order, bucket_seconds)
    w = (Window.partitionBy(key, "_bucket").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(key, "_bucket")
    local = b.select("*", F.max(value).over(w).alias("_local"),
                     F.max(value).over(whole).alias("_bmax"),
                     F.lead(order).over(Window.partitionBy(key, "_bucket").orderBy(order))
                     .isNull().alias("_last"))
    summary = local.where("_last").select(key, "_bucket", "_bmax")
    wb = (Window.partitionBy(key).orderBy("_bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(key, "_bucket", F.max("_bmax").over(wb).alias("_carry"))
    return (local.join(carry, [key, "_bucket"], "left")
            .select(*df.columns, F.greatest("_local", "_carry").alias(out)))
