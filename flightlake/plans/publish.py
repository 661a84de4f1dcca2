"""Snapshot publication: decode feed snapshots into state vectors and
publish each as a JSON message.

Outputs under one folder:
  ``vectors/``     accepted vectors with their message text (Parquet),
  ``messages/``    the message texts, one per line (what a topic would carry),
  ``quarantine/``  vectors of 1 to 16 items, by snapshot_id and vector_index.
A broker can be the target instead of ``messages/`` by writing the
``message`` column with ``format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.decode import encode_message, explode_snapshots, vectors_to_states
from flightlake.schemas import STATE_COLUMNS

FULL_VECTOR = len(STATE_COLUMNS)


def decoded_vectors(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted state rows with ``message``, quarantined short vectors)."""
    vectors = explode_snapshots(snapshots)
    accepted = vectors_to_states(vectors.where(F.col("n_items") >= FULL_VECTOR))
    accepted = accepted.withColumn("message", encode_message())
    short = vectors.where(F.col("n_items") < FULL_VECTOR).select(
        "snapshot_id", "vector_index", "n_items")
    return accepted, short


def publish_vectors(snapshots: DataFrame, output: str,
                    partition: tuple[str, int] | None = None) -> None:
    """Decode and write the three outputs into a new folder.  With
    ``partition`` (name, value) each output gets that partition column and
    only that partition is replaced, which makes a repeated write of the same
    partition (a retried stream batch) idempotent."""
    accepted, short = decoded_vectors(snapshots)
    accepted = accepted.persist()
    try:
        for df, sub, fmt in ((accepted, "vectors", "parquet"),
                             (accepted.select("message"), "messages", "text"),
                             (short, "quarantine", "parquet")):
            writer_df = df
            if partition:
                writer_df = df.withColumn(partition[0], F.lit(partition[1]))
            if partition:
                w = (writer_df.write.mode("overwrite")
                     .option("partitionOverwriteMode", "dynamic").partitionBy(partition[0]))
            else:
                w = writer_df.write.mode("errorifexists")
            w.format(fmt).save(f"{output}/{sub}")
    finally:
        accepted.unpersist()


def publish_to_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Send one unkeyed message per row's ``message`` text to a topic.
    Needs the Kafka connector on the classpath."""
    (messages.select(F.col("message").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
