"""File listings: inventory and per-partition file statistics.

Both work on a listing table (path, modificationTime, length), so they run
as Spark jobs over listings of any size.  ``list_files`` builds such a
listing for a live folder from Spark's file index without reading contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files below ``path`` with size and modification time.  Spark's
    file index leaves out hidden ('.', '_') files; contents are never read
    because the ``content`` column is not selected."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "length", "modificationTime"))


def file_inventory(listing: DataFrame, prefix: str) -> DataFrame:
    """Listing rows whose path starts with ``prefix`` (plain text,
    case-sensitive); an empty prefix keeps everything."""
    return listing.where(F.col("path").startswith(F.lit(prefix))).select(
        "path", "length", "modificationTime")


def partition_file_stats(listing: DataFrame, root: str) -> DataFrame:
    """Per ``ingestion_date=yyyy-MM-dd`` folder directly under ``root``: data
    files, data bytes and newest write.  Hidden and marker files count for
    the newest write only; other spellings of the folder name are ignored."""
    root = root if root.endswith("/") else root + "/"
    rest = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    pattern = r"^ingestion_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$"
    parsed = (listing.where(F.col("path").startswith(F.lit(root)))
              .select(F.try_to_date(F.regexp_extract(rest, pattern, 1), "yyyy-MM-dd")
                      .alias("ingestion_date"),
                      F.regexp_extract(rest, pattern, 2).alias("_name"),
                      "length", "modificationTime")
              .where(F.col("ingestion_date").isNotNull() & (F.col("_name") != "")))
    is_data = ~(F.col("_name").startswith(".") | F.col("_name").startswith("_"))
    return parsed.groupBy("ingestion_date").agg(
        F.count_if(is_data).alias("data_files"),
        F.coalesce(F.sum(F.when(is_data, F.col("length"))), F.lit(0)).cast("bigint")
        .alias("data_bytes"),
        F.max("modificationTime").alias("newest"))
