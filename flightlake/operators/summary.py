"""Country summaries over flight_metrics.

Exact distinct counts are done in two aggregation levels: first per
(country, date, aircraft), which the map side pre-aggregates so a hot
transponder collapses to one row per task, then per (country, date).  This
avoids Spark's row-duplicating expand plan for ``count(DISTINCT)`` next to
other aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import finite


def _per_aircraft(metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Partial sums per group key and icao24."""
    alt = finite("altitude_km")
    spd = finite("speed_kmh")
    return metrics.groupBy(*keys, "icao24").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(alt).alias("_alt_sum"),
        F.count(alt).alias("_alt_n"),
        F.sum(spd).alias("_spd_sum"),
        F.count(spd).alias("_spd_n"),
        F.count_if(F.col("is_anomaly")).alias("_anomalies"),
    )


def _mean(sum_col: str, n_col: str):
    return F.sum(sum_col) / F.nullif(F.sum(n_col), F.lit(0))


def country_summary(metrics: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Per origin_country and date: distinct aircraft, rows, mean altitude
    and speed.  ``run_date`` limits the input to one ingestion date, which
    prunes to that partition; without it every date is summarised."""
    if run_date is not None:
        metrics = metrics.where(F.col("ingestion_date") == F.lit(run_date))
    per = _per_aircraft(metrics, ["origin_country", "ingestion_date"])
    return per.groupBy("origin_country", F.col("ingestion_date").alias("flight_date")).agg(
        F.count("icao24").alias("unique_aircraft"),
        F.sum("_rows").alias("total_flights"),
        _mean("_alt_sum", "_alt_n").alias("avg_altitude_km"),
        _mean("_spd_sum", "_spd_n").alias("avg_speed_kmh"),
    )


def approx_country_summary(metrics: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Country summary with HyperLogLog++ distinct aircraft: one pass, fixed
    memory per group, and repeats never change the sketch."""
    return metrics.groupBy("origin_country", F.col("ingestion_date").alias("flight_date")).agg(
        F.approx_count_distinct("icao24", rsd).cast("bigint").alias("approx_aircraft"),
        F.count(F.lit(1)).alias("total_flights"),
    )


def summary_rollup(metrics: DataFrame) -> DataFrame:
    """Totals per (date, country), per date and overall in one plan.

    The rollup runs over the small per-aircraft pre-aggregate; the grouping
    id tells the levels apart, so a NULL country stays its own group.
    """
    per = _per_aircraft(metrics, ["ingestion_date", "origin_country"])
    gid = F.grouping_id("ingestion_date", "origin_country")
    out = per.rollup("ingestion_date", "origin_country").agg(
        gid.alias("_gid"),
        F.count_distinct("icao24").alias("unique_aircraft"),
        F.sum("_rows").alias("observations"),
        F.sum("_anomalies").alias("anomalies"),
    )
    level = (F.when(F.col("_gid") == 0, "country")
             .when(F.col("_gid") == 1, "date")
             .otherwise("all"))
    return out.select(
        level.alias("level"),
        F.col("ingestion_date").alias("flight_date"),
        F.col("origin_country"),
        "unique_aircraft", "observations", "anomalies")


def top_countries_daily(metrics: DataFrame, k: int = 5) -> DataFrame:
    """Per date, the k countries with most distinct aircraft (ties: more
    rows, then country text by code point)."""
    per = (metrics.where(F.col("origin_country").isNotNull())
           .groupBy("ingestion_date", "origin_country", "icao24")
           .agg(F.count(F.lit(1)).alias("_rows")))
    per_country = per.groupBy("ingestion_date", "origin_country").agg(
        F.count("icao24").alias("aircraft"), F.sum("_rows").alias("observations"))
    w = Window.partitionBy("ingestion_date").orderBy(
        F.col("aircraft").desc(), F.col("observations").desc(),
        F.col("origin_country").asc())
    ranked = per_country.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        F.col("ingestion_date").alias("flight_date"), F.col("rank").cast("int"),
        "origin_country", "aircraft", "observations")
