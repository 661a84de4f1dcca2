"""Warehouse loads, partition publishing, exports and compaction."""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from flightlake.operators.metrics import split_required
from flightlake.plans.jobs import observed_rows
from flightlake.schemas import (FLIGHT_METRICS_SCHEMA, RAW_FLIGHTS_CLUSTERING,
                                RAW_FLIGHTS_SCHEMA)
from flightlake.sinks.catalog import (create_table, folder_files, load_table,
                                      table_location)
from flightlake.sinks.files import replace_partition, write_parquet

# --- raw_flights: conformed landing table -------------------------------------------


def conform_raw_flights(flight: DataFrame) -> DataFrame:
    """Project flight rows to raw_flights: drop sensors, squawk, spi and
    position_source; type ingestion_date as DATE (NULL when not a valid
    'yyyy-MM-dd')."""
    cols = []
    for f in RAW_FLIGHTS_SCHEMA.fields:
        if f.name == "ingestion_date":
            cols.append(F.try_to_date(F.col("ingestion_date"), "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return flight.select(*cols)


def load_raw_flights(spark: SparkSession, flight: DataFrame, table: str = "aviation.raw_flights",
                     quarantine_path: str | None = None, mode: str = "append",
                     location: str | None = None) -> dict:
    """Create ``table`` if absent and load the accepted rows, sorted within
    files by origin_country then icao24.  Rows missing event_id or icao24
    go to ``quarantine_path``."""
    create_table(spark, table, RAW_FLIGHTS_SCHEMA, "ingestion_date", location)
    accepted, rejected = split_required(flight)
    obs = Observation("raw_flights")
    load_table(spark, conform_raw_flights(accepted).observe(obs, F.count(F.lit(1)).alias("rows")),
               table, mode=mode, sort_by=RAW_FLIGHTS_CLUSTERING)
    rejected_rows = 0
    if quarantine_path:
        robs = Observation("raw_flights_rejected")
        rejected.observe(robs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(
            quarantine_path)
        rejected_rows = observed_rows(robs)
    return {"rows": observed_rows(obs), "rejected": rejected_rows}


# --- flight_metrics publishing and loading ------------------------------------------


def publish_partition(metrics: DataFrame, run_date: dt.date, export_root: str) -> None:
    """Write one date of flight_metrics under ``export_root/ingestion_date=...``,
    replacing only that date's folder."""
    day = metrics.where(F.col("ingestion_date") == F.lit(run_date))
    replace_partition(day, export_root, "ingestion_date", run_date)


def partition_folder(spark: SparkSession, table: str, run_date: dt.date) -> str:
    """Where ``table`` keeps one date, also when that partition was moved."""
    spec = {"ingestion_date": run_date.isoformat()}
    known = spark.sql(f"SHOW PARTITIONS {table} PARTITION (`ingestion_date` = '{run_date}')")
    return f"{table_location(spark, table)}/ingestion_date={run_date}" if known.isEmpty() else table_location(spark, table, spec)


def load_metrics_table(spark: SparkSession, metrics: DataFrame, run_date: dt.date,
                       table: str = "aviation.flight_metrics", mode: str = "replace_partition",
                       location: str | None = None) -> DataFrame:
    """Load one date of metrics rows into ``table`` and return a one-row
    report: table_name, ingestion_date, rows_loaded, bytes_written."""
    create_table(spark, table, FLIGHT_METRICS_SCHEMA, "ingestion_date", location)
    day = metrics.where(F.col("ingestion_date") == F.lit(run_date))
    folder = partition_folder(spark, table, run_date)
    before = folder_files(spark, folder)
    obs = Observation("metrics_load")
    load_table(spark, day.observe(obs, F.count(F.lit(1)).alias("rows")), table, mode=mode, partition_value=run_date)
    after = folder_files(spark, partition_folder(spark, table, run_date))
    written = sum(size for path, size in after.items() if path not in before)
    rows = observed_rows(obs)
    return spark.createDataFrame(
        [(table, run_date, int(rows), int(written))],
        "table_name string, ingestion_date date, rows_loaded bigint, bytes_written bigint")


def append_date(spark: SparkSession, df: DataFrame, run_date: dt.date, table: str) -> dict:
    """Append one date's rows to ``table``, creating it day-partitioned from
    the frame's own schema when absent; returns rows, bytes and table name.

    Only that date's files are listed, so the cost does not grow with the table."""
    day = df.where(F.col("ingestion_date") == F.lit(run_date))
    exists = spark.catalog.tableExists(table)
    before = folder_files(spark, partition_folder(spark, table, run_date)) if exists else {}
    obs = Observation("append_date")
    writer = day.observe(obs, F.count(F.lit(1)).alias("rows"))
    if exists:
        load_table(spark, writer, table, mode="append")
    else:
        writer.hint("rebalance", "ingestion_date").write.mode("append").partitionBy(
            "ingestion_date").saveAsTable(table)
    after = folder_files(spark, partition_folder(spark, table, run_date))
    written = sum(s for p, s in after.items() if p not in before)
    return {"table": table, "rows": observed_rows(obs), "bytes": written}


# --- repair -------------------------------------------------------------------------


def distinct_loads(metrics: DataFrame) -> DataFrame:
    """One row per observation, with the earliest ``processing_time`` of its loads
    and their number as ``loads``.

    Loads of one observation are equal in all other columns; NULL equals NULL, NaN
    equals NaN and 0.0 equals -0.0.  Repeats collapse within each task first.
    """
    same = [f.name for f in FLIGHT_METRICS_SCHEMA.fields if f.name != "processing_time"]
    numbers = [f.name for f in FLIGHT_METRICS_SCHEMA.fields if isinstance(f.dataType, DoubleType)]
    # Grouping turns -0.0 into 0.0; the smallest value keeps a number as it was stored.
    keys = [F.col(c).alias(f"_{c}" if c in numbers else c) for c in same]
    return metrics.groupBy(*keys).agg(
        F.min("processing_time").alias("processing_time"), F.count("*").alias("loads"),
        *[F.min(c).alias(c) for c in numbers]).select(*FLIGHT_METRICS_SCHEMA.fieldNames(), "loads")


def repair_reruns(spark: SparkSession, path: str) -> DataFrame:
    """Remove repeated loads from the date-partitioned metrics folder ``path``.

    Only dates with repeats are rewritten, each in place of its old files; the
    files of other dates stay as they are.  Returns ``ingestion_date`` and
    ``rows_removed`` of the rewritten dates.  A second run finds nothing to do.
    """
    once = distinct_loads(spark.read.schema(FLIGHT_METRICS_SCHEMA).parquet(path))
    removed = once.groupBy("ingestion_date").agg(
        (F.sum("loads") - F.count("*")).alias("rows_removed")).where("rows_removed > 0").collect()  # one row per date
    if removed:
        dates = [r.ingestion_date for r in removed]
        write_parquet(once.where(F.col("ingestion_date").isin(dates)).drop("loads"), path)
    return spark.createDataFrame(removed, "ingestion_date date, rows_removed bigint")


# --- exports ------------------------------------------------------------------------

EXPORT_FORMATS = ("parquet", "csv", "json", "avro")
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# CSV keeps surrounding blanks, writes NULL as \N so that it stays apart from
# the empty string, and keeps microseconds in timestamps.  Backslashes and line
# breaks in texts are written as \\, \n and \r: each record is one line, so
# readers can split the files, and no text looks like NULL.
_CSV_OPTIONS = {
    "escape": '"',
    "header": "true",
    "timestampFormat": _TS_FORMAT,
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])


def _escaped(text: Column) -> Column:
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _unescaped(text: Column) -> Column:
    """Undo ``_escaped``: what lies between double backslashes holds only line breaks."""
    parts = F.transform(F.split(text, r"\\\\"), lambda part: F.replace(
        F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(text.isNotNull(), F.array_join(parts, "\\"))


def _format(name: str) -> str:
    fmt = (name or "").strip().lower()
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unsupported export format {name!r}; use one of {EXPORT_FORMATS}")
    return fmt


def export_table(df: DataFrame, destination: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``destination`` as Parquet, CSV with header, JSON lines
    (NULL fields kept) or Avro.  The name is case-insensitive; any other is
    refused before anything is written."""
    fmt = _format(fmt)
    w = (_texts(df, _escaped) if fmt == "csv" else df).write.mode("errorifexists")
    if fmt == "csv":
        w = w.options(**_CSV_OPTIONS)
    elif fmt == "json":
        w = w.option("ignoreNullFields", "false").option("timestampFormat", _TS_FORMAT)
    w.format(fmt).save(destination)


def read_export(spark: SparkSession, destination: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read an export back with the table's schema."""
    fmt = _format(fmt)
    r = spark.read.schema(schema)
    if fmt == "csv":
        r = r.options(**_CSV_OPTIONS)
    elif fmt == "json":
        r = r.option("timestampFormat", _TS_FORMAT)
    found = r.format(fmt).load(destination)
    return _texts(found, _unescaped) if fmt == "csv" else found


# --- compaction ---------------------------------------------------------------------

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_partition(spark: SparkSession, table: str, partition_col: str, value: str,
                      target_bytes: int = TARGET_FILE_BYTES) -> dict:
    """Rewrite one partition of a catalog table into files near
    ``target_bytes`` and switch the partition to them in one catalog update.

    The new files lie beside the table's folder, not in it.  So readers of the
    table see the old files or the new ones, and readers of the folder only the
    old ones.  The old folder is left in place and returned, since other jobs
    may still be reading it.  If files were added to it during the rewrite the
    partition is not switched and an error is raised; run the job again.
    """
    spec = {partition_col: value}
    old = table_location(spark, table, spec)
    sizes = folder_files(spark, old)
    n_files = max(1, math.ceil(sum(sizes.values()) / target_bytes))
    new = f"{table_location(spark, table).rstrip('/')}-compacted/{partition_col}={value}-{uuid.uuid4().hex[:12]}"
    rows = spark.table(table).where(F.col(partition_col) == F.lit(value)).drop(partition_col)
    rows.repartition(n_files).write.mode("errorifexists").parquet(new)
    if folder_files(spark, old) != sizes:
        raise RuntimeError(f"{old} changed while it was being compacted")
    spark.sql(f"ALTER TABLE {table} PARTITION (`{partition_col}` = '{value}') "
              f"SET LOCATION '{new}'")
    spark.catalog.refreshTable(table)
    return {"old_location": old, "new_location": new, "files": n_files,
            "input_files": len(sizes)}
