"""Batch jobs: daily metrics, backfill and the quality run.

Each job reads, transforms and writes in one Spark application.  Counts are
taken with ``DataFrame.observe`` while the data is written, so no job scans
its input a second time just to count it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flightlake.functions import to_ts
from flightlake.operators import landing_time
from flightlake.operators import metrics as m
from flightlake.operators import quality as q
from flightlake.session import checkpoint_root
from flightlake.sinks.files import replace_partition, stored_partitions, write_parquet


def observed_rows(obs: Observation) -> int:
    """Rows counted by an observation; a write of empty input may run no
    task at all, in which case nothing was observed and the count is 0."""
    if obs._jo is not None and obs._jo.getRow().length() == 0:
        return 0
    return int(obs.get.get("rows", 0) or 0)


def _observed_write(df: DataFrame, path: str, name: str, run_date: dt.date | None = None) -> int:
    """Replace one date's partition, or all dates present in ``df``."""
    obs = Observation(name)
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if run_date:
        replace_partition(counted, path, "ingestion_date", run_date)
    else:
        write_parquet(counted, path)
    return observed_rows(obs)


def run_daily_metrics(flight: DataFrame, run_date: dt.date, processing_time: dt.datetime,
                      metrics_path: str, quarantine_path: str) -> dict:
    """Build one ingestion date's flight_metrics partition and replace it.

    Only the run date's rows are read.  Rows missing event_id or icao24 go
    to ``quarantine_path`` (also replaced per date, so reruns are safe).
    """
    day = flight.where(F.col("ingestion_date") == F.lit(run_date.isoformat()))
    accepted, rejected = m.split_required(day)
    rows = _observed_write(m.to_metrics(accepted, processing_time, F.lit(run_date)),
                           metrics_path, "daily_metrics", run_date)
    rejected_rows = _observed_write(rejected, quarantine_path, "daily_metrics_rejected", run_date)
    return {"run_date": run_date, "rows": rows, "rejected": rejected_rows}


def run_metrics_backfill(flight: DataFrame, processing_time: dt.datetime,
                         metrics_path: str, quarantine_path: str) -> dict:
    """Rebuild flight_metrics for every ingestion date in one pass.

    All dates present in the input are replaced, in the metrics and in the
    quarantine: a date whose rows are now all rejected, or all accepted, ends
    empty on the other side.  Other dates stay."""
    accepted, rejected = m.split_required(flight, valid_date=True)
    rows = _observed_write(m.to_metrics(accepted, processing_time), metrics_path,
                           "metrics_backfill")
    rejected_rows = _observed_write(rejected, quarantine_path, "metrics_backfill_rejected")
    dates = flight.groupBy("ingestion_date").agg(F.count_if(m.required_present()).alias("accepted"),
                                                 F.count_if(~m.required_present()).alias("rejected"))
    found = dates.where(F.try_to_date("ingestion_date", "yyyy-MM-dd").isNotNull()).collect()  # one row per date
    for frame, path, side in ((m.to_metrics(accepted, processing_time), metrics_path, "accepted"),
                              (rejected, quarantine_path, "rejected")):
        stored = stored_partitions(flight.sparkSession, path, "ingestion_date")
        for date in sorted(r.ingestion_date for r in found if not r[side] and r.ingestion_date in stored):
            replace_partition(frame.limit(0), path, "ingestion_date", date)
    return {"rows": rows, "rejected": rejected_rows}


def run_quality(spark: SparkSession, metrics: DataFrame, run_date: dt.date, as_of: dt.date,
                report_path: str | None = None, stored: DataFrame | None = None) -> list:
    """Run every check, append the full report (stamped with the run date
    and as-of date) to ``report_path``, then fail on any breach."""
    rows = write_quality_report(spark, metrics, run_date, as_of, report_path, stored)
    q.raise_on_failure(rows)
    return rows


def write_quality_report(spark: SparkSession, metrics: DataFrame, run_date: dt.date, as_of: dt.date,
                         report_path: str | None = None, stored: DataFrame | None = None) -> list:
    """Run every check and append the report to ``report_path``; breaches do not raise."""
    rows = q.quality_report(spark, metrics, run_date, as_of, stored).collect()  # a dozen report rows
    if report_path:
        (spark.createDataFrame(rows, q.REPORT_SCHEMA)
         .withColumn("run_date", F.lit(run_date)).withColumn("as_of", F.lit(as_of))
         .coalesce(1).write.mode("append").json(report_path))
    return rows


def run_landing_time_model(spark: SparkSession, dedup: DataFrame, model_path: str, report_path: str,
                           cutoff: int | None = None) -> DataFrame:
    """Learn the time until landing from flights before ``cutoff`` and predict it for those after.

    ``cutoff`` is in seconds since 1970; by default midnight UTC seven days before
    the date of the latest landing.  Flights under way at that time are neither
    learnt from nor predicted.

    The model is saved to ``model_path`` (``PipelineModel.load`` reads it back), and
    its median error is written to ``report_path`` beside that of always guessing
    the median of the learnt times.  Returns the predictions; none, and no files,
    when there is no flight to learn from.
    """
    checkpoint_root(spark)
    rows = landing_time.observed_flights(dedup).checkpoint()
    if cutoff is None:
        latest = rows.agg(F.max("landed")).first()[0] or 0
        cutoff = (latest // 86400 - 7) * 86400
    learnt, later = rows.where(F.col("landed") < cutoff), rows.where(F.col("took_off") >= cutoff)
    known, guess = learnt.agg(F.count("*"), F.percentile("actual_s", F.lit(0.5))).first()
    shown = ["icao24", to_ts("last_contact").alias("event_time"), "actual_s", "predicted_s"]
    if not known:
        return later.limit(0).withColumn("predicted_s", F.lit(0.0)).select(*shown)
    model = landing_time.train(learnt, known)
    model.save(model_path)
    found = landing_time.predict(model, later).select(*shown).checkpoint()

    def error(guessed):
        return F.percentile_approx(F.abs(guessed - F.col("actual_s")), 0.5, 100_000)

    found.agg(F.count("*").alias("observations"), error(F.col("predicted_s")).alias("median_error_s"),
              F.lit(guess).alias("constant_guess_s"), error(F.lit(guess)).alias("median_error_of_guess_s")).withColumn(
        "learnt_from", F.lit(known)).coalesce(1).write.json(report_path)
    return found
