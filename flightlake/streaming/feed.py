"""The whole live chain as one job: feed snapshots in, country summaries out.

Four streams hand over through folders, each with its own checkpoint:

* snapshots -> ``topic``: one message per state vector,
* topic -> ``landed``: flight rows by arrival date,
* topic -> ``preview``: the same messages for a look, on a trigger of their own,
* landed -> ``flight_metrics``: every date that got new rows is rebuilt whole.

Each stream writes every input once, also across a stop, and a date's metrics are
always replaced.  So neither batches nor restarts nor reruns change the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlake.operators.decode import encode_message, explode_snapshots, vectors_to_states
from flightlake.operators.summary import country_summary
from flightlake.plans.batch import EmptyRunDate, create_summary_view
from flightlake.plans.jobs import run_metrics_backfill
from flightlake.plans.publish import FULL_VECTOR
from flightlake.schemas import FLIGHT_METRICS_SCHEMA, FLIGHT_SCHEMA
from flightlake.sinks.files import make_folder, stored_partitions
from flightlake.sources.tables import stream_path
from flightlake.streaming.messages import start_landing, start_preview
from flightlake.streaming.runner import check_outside, run_to_end, with_trigger


def topic_records(snapshots: DataFrame) -> DataFrame:
    """One unkeyed message per accepted vector, timed by its snapshot's fetch."""
    vectors = explode_snapshots(snapshots, keep=("fetched_at",)).where(F.col("n_items") >= FULL_VECTOR)
    states = vectors_to_states(vectors, keep=("fetched_at",))
    return states.select(encode_message().cast("binary").alias("value"), F.col("fetched_at").alias("timestamp"))


def start_topic(snapshots: DataFrame, topic: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Publish new snapshots to the folder ``topic``, in the layout of topic records.
    Ids that were published before are dropped."""
    check_outside(checkpoint, topic)
    writer = topic_records(snapshots).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start(topic)


def build_dates(spark: SparkSession, output: str, dates: list[str], processing_time: dt.datetime) -> None:
    """Replace the metrics of the given landing dates, each from all that has landed for it."""
    landed = spark.read.schema(FLIGHT_SCHEMA).parquet(f"{output}/landed")
    run_metrics_backfill(landed.where(F.col("ingestion_date").isin(dates)), processing_time,
                         f"{output}/flight_metrics", f"{output}/quarantine")


def start_metrics(spark: SparkSession, output: str, processing_time: dt.datetime | None = None,
                  trigger: str | None = None) -> StreamingQuery:
    """Rebuild the metrics of every date that gets new rows, by default stamped with the current time."""
    def rebuild(batch: DataFrame, batch_id: int) -> None:
        dates = [r[0] for r in batch.distinct().collect()]
        if dates:
            build_dates(batch.sparkSession, output, dates, processing_time or dt.datetime.now(dt.timezone.utc))

    landed = stream_path(spark, f"{output}/landed", "flight").select("ingestion_date")
    writer = landed.writeStream.option("checkpointLocation", f"{output}/checkpoints/metrics").foreachBatch(rebuild)
    return with_trigger(writer, trigger).start()


def start_feed(spark: SparkSession, snapshots: DataFrame, topic: str, output: str, trigger: str = "1 minute",
               preview_trigger: str = "5 seconds") -> list[StreamingQuery]:
    """Run all four streams until they are stopped; results appear below ``output``."""
    _make_folders(spark, topic, output)
    records = stream_path(spark, topic, "messages")
    return [start_topic(snapshots, topic, f"{output}/checkpoints/topic", trigger),
            start_landing(records, f"{output}/landed", f"{output}/checkpoints/landing", trigger),
            start_preview(records, f"{output}/preview", f"{output}/checkpoints/preview", preview_trigger),
            start_metrics(spark, output, trigger=trigger)]


def _make_folders(spark: SparkSession, topic: str, output: str) -> None:
    for path in (topic, *[f"{output}/{name}" for name in ("landed", "preview", "flight_metrics", "quarantine")]):
        make_folder(spark, path)


def run_feed(spark: SparkSession, snapshots: DataFrame, topic: str, output: str, processing_time: dt.datetime,
             dates: list[dt.date] | None = None, view: str = "country_summary") -> DataFrame:
    """Take everything that is there through the chain, then return the country summaries.

    ``snapshots`` is a stream.  A later call with the same folders goes on where this
    one ended.  ``dates`` limits metrics and summaries to some landing dates (default:
    all); one without accepted rows raises ``EmptyRunDate``.  The view ``view`` is
    replaced by one over the metrics of all dates built so far.
    """
    _make_folders(spark, topic, output)
    run_to_end(start_topic(snapshots, topic, f"{output}/checkpoints/topic"))
    records = stream_path(spark, topic, "messages")
    run_to_end(start_landing(records, f"{output}/landed", f"{output}/checkpoints/landing"),
               start_preview(records, f"{output}/preview", f"{output}/checkpoints/preview", None))
    if dates is None:
        run_to_end(start_metrics(spark, output, processing_time))
    else:
        build_dates(spark, output, [d.isoformat() for d in dates], processing_time)
    metrics = spark.read.schema(FLIGHT_METRICS_SCHEMA).parquet(f"{output}/flight_metrics")
    for date in dates or []:
        if metrics.where(F.col("ingestion_date") == F.lit(date)).isEmpty():
            raise EmptyRunDate(f"no accepted rows for {date}")
    if stored_partitions(spark, f"{output}/flight_metrics", "ingestion_date"):
        create_summary_view(spark, f"parquet.`{output}/flight_metrics`", None, view)
    return country_summary(metrics if dates is None else metrics.where(F.col("ingestion_date").isin(dates)))
