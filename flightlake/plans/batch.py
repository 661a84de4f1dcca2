"""The scheduled batch and ad-hoc SQL.

The batch runs as one Spark application: build the run date's metrics,
publish that partition, load it into the warehouse table, refresh the summary
view, check the date is non-empty and return the date's summary.  Every step
replaces the run date rather than appending, so a rerun changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators.summary import country_summary
from flightlake.plans.jobs import run_daily_metrics
from flightlake.plans.tables import load_metrics_table, publish_partition
from flightlake.schemas import FLIGHT_METRICS_SCHEMA
from flightlake.sinks.files import read_partition


class EmptyRunDate(RuntimeError):
    """The run date has no accepted rows."""


def create_summary_view(spark: SparkSession, table: str, run_date: dt.date | None,
                        view: str = "country_summary") -> None:
    """Create or replace a view summarising ``table`` for ``run_date``, or for
    every date.  The date is a typed literal, not user text."""
    chosen = f"WHERE ingestion_date = DATE '{run_date.isoformat()}'" if run_date else ""
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT origin_country, ingestion_date AS flight_date,
               count(DISTINCT icao24) AS unique_aircraft, count(*) AS total_flights,
               avg(CASE WHEN NOT isnan(altitude_km) THEN altitude_km END) AS avg_altitude_km,
               avg(CASE WHEN NOT isnan(speed_kmh) THEN speed_kmh END) AS avg_speed_kmh
        FROM {table}
        {chosen}
        GROUP BY origin_country, ingestion_date""")


def run_scheduled_batch(spark: SparkSession, flight: DataFrame, run_date: dt.date,
                        processing_time: dt.datetime, metrics_path: str, quarantine_path: str,
                        publish_path: str, table: str = "aviation.flight_metrics",
                        table_location: str | None = None,
                        view: str = "country_summary") -> DataFrame:
    """Run the batch for one date and return that date's country summary.
    Raises ``EmptyRunDate`` when the date has no accepted rows."""
    result = run_daily_metrics(flight, run_date, processing_time, metrics_path, quarantine_path)
    if result["rows"] == 0:
        raise EmptyRunDate(f"no accepted rows for {run_date}")
    day = read_partition(spark, metrics_path, FLIGHT_METRICS_SCHEMA, "ingestion_date", run_date)
    publish_partition(day, run_date, publish_path)
    load_metrics_table(spark, day, run_date, table=table, mode="replace_partition",
                       location=table_location)
    create_summary_view(spark, table, run_date, view)
    return country_summary(spark.table(table), run_date)


def run_sql(spark: SparkSession, query: str, args: dict | None = None,
            tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run an analyst's SQL with named parameters (``:name``) bound, not
    spliced, over the given tables registered as temporary views."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})


# An example analyst query: per landing date, observations landed and metric
# rows loaded, for dates from a bound start date on.
LANDED_VS_LOADED_SQL = """
SELECT f.day, f.landed, coalesce(m.loaded, 0) AS loaded
FROM (SELECT try_cast(ingestion_date AS DATE) AS day, count(*) AS landed
      FROM flight GROUP BY 1) AS f
LEFT JOIN (SELECT ingestion_date AS day, count(*) AS loaded
           FROM flight_metrics GROUP BY 1) AS m ON f.day = m.day
WHERE f.day >= :since
"""


def landed_vs_loaded(spark: SparkSession, flight: DataFrame, metrics: DataFrame,
                     since: dt.date) -> DataFrame:
    return run_sql(spark, LANDED_VS_LOADED_SQL, {"since": since},
                   {"flight": flight, "flight_metrics": metrics}).select(
        "day", "landed", F.col("loaded").cast("bigint"))
