"""Catalog tables: creation, loads with write modes, and file sizes.

Tables are Parquet, partitioned by day.  Spark does not allow clustering
together with partitioning, so clustering is done by sorting rows within
each written file, which gives Parquet min/max statistics that skip data.
Loads match columns by name: the frame is projected to the table's own
column order (partition column last) before ``insertInto``, which matches
by position.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightlake.sinks.files import rebalanced

LOAD_MODES = ("append", "overwrite", "error_if_not_empty", "replace_partition")


def create_table(spark: SparkSession, table: str, schema: StructType,
                 partition_col: str | None = "ingestion_date", location: str | None = None,
                 database_location: str | None = None) -> None:
    """Create the namespace and the table when absent; an existing table is
    left as it is."""
    db = table.split(".")[0] if "." in table else None
    if db:
        loc = f" LOCATION '{database_location}'" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{loc}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY (`{partition_col}`)" if partition_col else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{part}{where}")


@contextmanager
def _session_conf(spark: SparkSession, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def load_table(spark: SparkSession, df: DataFrame, table: str, mode: str = "append",
               partition_col: str | None = "ingestion_date", sort_by=(), partition_value=None) -> None:
    """Insert ``df`` into ``table``, matching columns by name.

    ``append`` adds rows; ``overwrite`` replaces the table; ``replace_partition``
    replaces only the partitions present in ``df``, or the one named by
    ``partition_value``, also when ``df`` has no rows; ``error_if_not_empty``
    refuses a table that already holds rows.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; use one of {LOAD_MODES}")
    target = spark.table(table)
    if mode == "error_if_not_empty" and not target.isEmpty():
        raise RuntimeError(f"table {table} is not empty")
    ordered = df.select(*[f"`{c}`" for c in target.columns])
    if mode == "replace_partition" and partition_value is not None:
        view = f"load_{uuid.uuid4().hex}"
        rebalanced(ordered.drop(partition_col), [], sort_by).createOrReplaceTempView(view)
        with _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_col}` = '{partition_value}') "
                      f"SELECT * FROM {view}")
        spark.catalog.dropTempView(view)
        return
    parts = [partition_col] if partition_col else []
    out = rebalanced(ordered, parts, sort_by)
    overwrite_mode = "static" if mode == "overwrite" else "dynamic"
    with _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", overwrite_mode):
        out.write.insertInto(table, overwrite=mode in ("overwrite", "replace_partition"))


def table_location(spark: SparkSession, table: str, partition: dict | None = None) -> str:
    """Storage location of a table or of one of its partitions."""
    spec = ""
    if partition:
        spec = " PARTITION (" + ", ".join(f"`{k}` = '{v}'" for k, v in partition.items()) + ")"
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}{spec}").collect()
    return [r[1] for r in rows if r[0] == "Location"][0]


def folder_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Sizes of the data files below ``path`` (metadata only, no reads)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return {}
    out = {}
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith((".", "_")):
            out[st.getPath().toString()] = st.getLen()
    return out
