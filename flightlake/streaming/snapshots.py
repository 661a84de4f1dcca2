"""Streaming publication of feed snapshots as JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from flightlake.plans.publish import publish_vectors
from flightlake.schemas import STATE_SCHEMA
from flightlake.sinks.files import make_folder
from flightlake.streaming.runner import check_outside, with_trigger


PUBLISHED_SCHEMA = StructType([StructField("snapshot_id", LongType()), StructField("vector_index", IntegerType()),
                               *STATE_SCHEMA.fields, StructField("message", StringType())])


def start_snapshot_publish(snapshots: DataFrame, output: str, checkpoint: str,
                           trigger: str | None = None) -> StreamingQuery:
    """Decode new snapshot documents and publish one message per vector.

    Snapshot ids already seen are dropped by the stream's de-duplication
    state, so a document delivered twice publishes once.  Each batch writes
    under its batch id with partition overwrite, so a retried batch replaces
    its own output instead of adding to it.
    """
    check_outside(checkpoint, output)
    make_folder(snapshots.sparkSession, f"{output}/vectors")
    fresh = snapshots.dropDuplicates(["snapshot_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_vectors(batch, output, partition=("batch_id", batch_id))

    writer = fresh.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return with_trigger(writer, trigger).start()


def published_rows(spark, output: str) -> DataFrame:
    """Rows published so far (all batches)."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{output}/vectors")
