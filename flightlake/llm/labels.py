"""Bounded samples of rows and of labelled texts, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest_by_hash(df: DataFrame, key: str, rows: int, total: int) -> DataFrame:
    """The ``rows`` rows with the lowest 64-bit hash in ``key``, out of about ``total``.

    Rows that are surely too high are dropped first, so the task that orders
    the rest gets about twice as many as it keeps, however large the table.
    """
    highest = int(min(1.0, (2 * rows + 100) / max(total, 1)) * 2**64) - 2**63 - 1
    return df.where(F.col(key) <= highest).orderBy(key).limit(rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text, key, label`` of at most ``rows`` labelled ids, the lowest by hash.

    Both tables have the column ``_id``.  Ids labelled twice count once, with
    the higher label; null ids and labels are left out.
    """
    known = labels.where("_id is not null and label is not null")
    chosen = lowest_by_hash(known.groupBy("_id").agg(F.max("label").cast("int").alias("label")).withColumn(
        "key", F.xxhash64("_id")), "key", rows, known.count())
    return docs.join(F.broadcast(chosen), "_id").select("text", "key", "label")
