"""Partitioned Parquet writes that replace only the partitions they touch.

Rows are rebalanced on the partition columns before writing: adaptive
execution splits a large date into advisory-sized tasks and merges small
ones, so each date gets a few well-sized files instead of one file per input
task (too many) or one task per date (too slow).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODES = ("append", "overwrite", "replace_partitions", "error_if_exists")


def rebalanced(df: DataFrame, partition_cols: tuple[str, ...] | list[str],
               sort_by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Rebalance on the partition columns, sorting each task's rows by the
    partition columns and then ``sort_by`` so files come out clustered."""
    out = df.hint("rebalance", *partition_cols) if partition_cols else df.hint("rebalance")
    order = list(partition_cols) + list(sort_by)
    return out.sortWithinPartitions(*order) if order else out


def write_parquet(df: DataFrame, path: str, partition_cols=("ingestion_date",),
                  mode: str = "replace_partitions", sort_by=()) -> None:
    """Write Parquet under ``path``.

    ``replace_partitions`` replaces only the partitions present in ``df``;
    ``overwrite`` replaces the whole folder; ``append`` adds files;
    ``error_if_exists`` refuses an existing folder.
    """
    if mode not in MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {MODES}")
    writer = rebalanced(df, list(partition_cols), sort_by).write
    if mode == "replace_partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "error_if_exists":
        writer = writer.mode("errorifexists")
    else:
        writer = writer.mode(mode)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def replace_partition(df: DataFrame, path: str, column: str, value, sort_by=()) -> None:
    """Write ``df`` as the partition ``column=value`` under ``path``, in place of
    what that partition held, also when ``df`` has no rows."""
    rebalanced(df.drop(column), (), sort_by).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def make_folder(spark, path: str) -> None:
    """Create the folder ``path`` unless it exists, so that a stream can read it before its first file."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def stored_partitions(spark, path: str, column: str) -> set[str]:
    """Values of the partitions under ``path``, from one listing of its folders."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return {n.split("=", 1)[1] for n in names if n.startswith(f"{column}=")}


def read_partition(spark, path: str, schema, column: str, value) -> DataFrame:
    """Read one partition back from a partitioned folder (pruned scan), with
    columns in the schema's order."""
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
            .where(F.col(column) == F.lit(value)).select(*schema.fieldNames()))
