"""Batch and streaming readers for the tables kept under one data root.

Each table is Parquet at ``<root>/<name>.parquet``.  Readers always pass the
declared schema, so no job pays for or depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.schemas import schema_for


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(schema_for(name)).parquet(table_path(root, name))


def read_flight(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight")


def read_metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_metrics")


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages")


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshots")


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


# Files a file stream takes per micro-batch by default, so the first batch
# over a large backlog stays bounded (``availableNow`` still drains it all).
MAX_FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Read a table's files as a stream: each new file becomes new input."""
    reader = spark.readStream.schema(schema_for(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A brace glob lets the file source take a single-file table as well as
    # a folder of files.
    return reader.parquet(f"{root.rstrip('/')}/{{{name}}}.parquet")


def stream_path(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Read a folder of Parquet files in table ``name``'s layout as a stream."""
    reader = spark.readStream.schema(schema_for(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_snapshot_documents(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Feed documents landed as one JSON file each, as snapshot rows.

    Each file is read whole (a multi-line document would otherwise be split
    into lines and parse to nothing).  The id is a hash of the file path, so
    a file read twice keeps its id; the fetch time is the file's
    modification time.  As a stream, new files are new snapshots.
    """
    from pyspark.sql import functions as F
    docs = (spark.readStream if stream else spark.read).text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"))
    return docs.select(F.xxhash64("_path").alias("snapshot_id"), "fetched_at",
                       F.lit(200).alias("http_status"), "body")
