"""Data-quality checks on flight_metrics, as report rows.

Every check yields rows ``(check, subject, observed, expected, passed)``.  The
row count and null counts for a date share one aggregate over that date's
partition; freshness takes one aggregate over the date column of the whole
table; the schema check reads only metadata.  Raising is a separate step
(``raise_on_failure``), so the full report can be written first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from flightlake.schemas import QUALITY_CONTRACT

REPORT_SCHEMA = StructType([
    StructField("check", StringType(), True),
    StructField("subject", StringType(), True),
    StructField("observed", StringType(), True),
    StructField("expected", StringType(), True),
    StructField("passed", BooleanType(), True),
])

# Largest allowed count of NULLs per column on one date (row counts).
NULL_BUDGETS: list[tuple[str, int]] = [
    ("icao24", 5),
    ("longitude", 10),
    ("latitude", 10),
    ("altitude_km", 15),
]


class QualityCheckFailed(RuntimeError):
    """Raised after the report is written when any check failed."""


def schema_report(spark: SparkSession, df: DataFrame,
                  contract: list[tuple[str, str]] = QUALITY_CONTRACT) -> DataFrame:
    """One row per contract column: its type name, or 'missing'."""
    types = {f.name: f.dataType.simpleString().lower() for f in df.schema.fields}
    rows = []
    for name, expected in contract:
        observed = types.get(name, "missing")
        rows.append(("schema", name, observed, expected, observed == expected))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def null_profile(metrics: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Row count and NULL counts (NaN is not NULL) per key, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for column, _ in NULL_BUDGETS:
        name = "null_altitude" if column == "altitude_km" else f"null_{column}"
        aggs.append(F.count_if(F.col(column).isNull()).alias(name))
    if keys:
        return metrics.groupBy(*keys).agg(*aggs)
    return metrics.agg(*aggs)


def within_budgets(budgets: list[tuple[str, int]] = NULL_BUDGETS):
    cond = F.lit(True)
    for column, limit in budgets:
        name = "null_altitude" if column == "altitude_km" else f"null_{column}"
        cond = cond & (F.col(name) <= limit)
    return cond


def null_budgets_by_day(metrics: DataFrame) -> DataFrame:
    """Null profile and budget verdict for every ingestion date."""
    prof = null_profile(metrics, ["ingestion_date"])
    return prof.withColumn("within_budgets", within_budgets())


def dated_report(metrics: DataFrame, run_date: dt.date,
                 budgets: list[tuple[str, int]] = NULL_BUDGETS) -> DataFrame:
    """Row count and null budgets for one date, from a single aggregate."""
    day = metrics.where(F.col("ingestion_date") == F.lit(run_date))
    have = set(metrics.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for column, _ in budgets:
        if column in have:
            aggs.append(F.count_if(F.col(column).isNull()).alias(f"n_{column}"))
    prof = day.agg(*aggs)
    entries = [F.struct(F.lit("row_count").alias("check"), F.lit("rows").alias("subject"),
                        F.col("rows").cast("string").alias("observed"),
                        F.lit(">0").alias("expected"), (F.col("rows") > 0).alias("passed"))]
    for column, limit in budgets:
        if column in have:
            observed = F.col(f"n_{column}")
            entries.append(F.struct(
                F.lit("nulls").alias("check"), F.lit(column).alias("subject"),
                observed.cast("string").alias("observed"),
                F.lit(f"<={limit}").alias("expected"), (observed <= limit).alias("passed")))
        else:
            entries.append(F.struct(
                F.lit("nulls").alias("check"), F.lit(column).alias("subject"),
                F.lit("missing").alias("observed"),
                F.lit(f"<={limit}").alias("expected"), F.lit(False).alias("passed")))
    return prof.select(F.inline(F.array(*entries)))


def freshness_report(metrics: DataFrame, as_of: dt.date, max_age_days: int = 1) -> DataFrame:
    """Latest ingestion_date of the whole table must not be older than
    ``as_of`` minus ``max_age_days``; an empty table is stale."""
    bound = as_of - dt.timedelta(days=max_age_days)
    latest = metrics.agg(F.max("ingestion_date").alias("latest"))
    return latest.select(
        F.lit("freshness").alias("check"), F.lit("ingestion_date").alias("subject"),
        F.col("latest").cast("string").alias("observed"),
        F.lit(bound.isoformat()).alias("expected"),
        F.coalesce(F.col("latest") >= F.lit(bound), F.lit(False)).alias("passed"))


def quality_report(spark: SparkSession, metrics: DataFrame, run_date: dt.date,
                   as_of: dt.date, stored: DataFrame | None = None) -> DataFrame:
    """Schema contract, row count, null budgets and freshness as report rows.
    ``stored`` is the table with the schema of its files, where ``metrics`` was
    read with the declared one."""
    return (schema_report(spark, metrics if stored is None else stored)
            .unionByName(dated_report(metrics, run_date))
            .unionByName(freshness_report(metrics, as_of)))


def raise_on_failure(report_rows: list) -> None:
    """Raise ``QualityCheckFailed`` naming every failed check."""
    failed = [f"{r['check']}:{r['subject']} observed={r['observed']} expected={r['expected']}"
              for r in report_rows if not r["passed"]]
    if failed:
        raise QualityCheckFailed("; ".join(failed))
