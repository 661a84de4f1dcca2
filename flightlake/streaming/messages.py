"""Streaming jobs over topic messages.

``messages`` is a streaming DataFrame with the broker source's columns
(``value`` binary, ``partition``, ``offset``, ``timestamp`` ...), from
``readStream.format("kafka")`` on a cluster or a file stream of landed
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlake.functions import aircraft_key
from flightlake.operators.decode import decode_messages, land_messages
from flightlake.schemas import STATE_SCHEMA
from flightlake.sinks.files import make_folder
from flightlake.sinks.state import drop_version, latest_version, merge_state_version
from flightlake.streaming.runner import check_outside, with_trigger


def kafka_messages(spark: SparkSession, servers: str, topic: str,
                   starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to one topic; lost offsets are tolerated, metadata refreshed
    every 5 s.  Needs the Kafka connector on the classpath."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "false")
            .option("kafka.metadata.max.age.ms", "5000")
            .load())


def start_landing(messages: DataFrame, output: str, checkpoint: str,
                  trigger: str | None = None) -> StreamingQuery:
    """Decode, stamp and append flight rows as Parquet partitioned by
    ingestion_date.  The file sink's log plus the checkpoint make the output
    exactly-once across stops and restarts."""
    check_outside(checkpoint, output)
    writer = (land_messages(messages).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint)
              .partitionBy("ingestion_date"))
    return with_trigger(writer, trigger).start(output)


def start_preview(messages: DataFrame, output: str, checkpoint: str,
                  trigger: str | None = "5 seconds") -> StreamingQuery:
    """Append every decoded state vector to the preview folder ``output`` on
    its own trigger.  The preview is kept in files, so it holds all records
    without filling the driver's memory."""
    check_outside(checkpoint, output)
    writer = (decode_messages(messages).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start(output)


def preview_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Register what the preview folder holds now as the view ``name``, for SQL."""
    table = spark.read.schema(STATE_SCHEMA).parquet(output)
    table.createOrReplaceTempView(name)
    return spark.table(name)


def _observation_key(messages: DataFrame) -> DataFrame:
    decoded = decode_messages(messages, keep=["partition", "offset", "timestamp"])
    return (decoded.where(F.col("icao24").isNotNull() & F.col("last_contact").isNotNull())
            .withColumn("icao24", aircraft_key("icao24")))


def dedup_counts(messages: DataFrame) -> DataFrame:
    """Per observation (aircraft, last_contact): the first record received
    (by timestamp, partition, offset) and the number of records carrying it."""
    keyed = _observation_key(messages)
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (keyed.groupBy("icao24", "last_contact")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("records"))
            .select("icao24", "last_contact", F.col("_first.partition").alias("partition"),
                    F.col("_first.offset").alias("offset"), "records"))


def start_dedup(messages: DataFrame, changes: str, checkpoint: str,
                trigger: str | None = None) -> StreamingQuery:
    """Stateful de-duplication of repeated sends.

    The aggregate lives in the checkpointed state store; each batch appends
    the observations it changed to ``changes`` under its batch id (a retried
    batch overwrites its own partition).  ``dedup_view`` reads the current
    result.
    """
    check_outside(checkpoint, changes)
    make_folder(messages.sparkSession, changes)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(changes))

    writer = (dedup_counts(messages).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return with_trigger(writer, trigger).start()


DEDUP_SCHEMA = "icao24 string, last_contact long, partition int, offset long, records long, batch_id long"
_DEDUP_KEY = ["icao24", "last_contact"]
_DEDUP_COLUMNS = ["icao24", "last_contact", "partition", "offset", "records"]


def _latest_by_batch(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy(*_DEDUP_KEY).orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn"))


def _newest_fold(spark: SparkSession, folded: str | None) -> int | None:
    if not folded:
        return None
    done = [p for p in folder_files_all(spark, folded) if p.endswith("/_SUCCESS")]
    marks = [int(p.rsplit("/upto=", 1)[1].split("/", 1)[0]) for p in done if "/upto=" in p]
    return max(marks) if marks else None


def folder_files_all(spark: SparkSession, path: str) -> list[str]:
    """Every file below ``path``, markers included (metadata only)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    out, it = [], fs.listFiles(jpath, True)
    while it.hasNext():
        out.append(it.next().getPath().toString())
    return out


def _dedup_rows(spark: SparkSession, changes: str, folded: str | None) -> DataFrame:
    """Change rows with their batch id, starting from the newest fold."""
    rows = spark.read.schema(DEDUP_SCHEMA).parquet(changes)
    upto = _newest_fold(spark, folded)
    if upto is None:
        return rows
    base = spark.read.parquet(f"{folded.rstrip('/')}/upto={upto}")
    return base.unionByName(rows.where(F.col("batch_id") > upto))


def dedup_view(spark: SparkSession, changes: str, folded: str | None = None) -> DataFrame:
    """Current de-duplicated observations: each key's row from its latest
    batch.  With ``folded``, reading starts from the newest fold, so only the
    batches after it are read from the change log (the batch-id filter
    prunes the older partitions)."""
    return _latest_by_batch(_dedup_rows(spark, changes, folded)).select(*_DEDUP_COLUMNS)


def fold_dedup(spark: SparkSession, changes: str, folded: str) -> int | None:
    """Write the current view, as of the newest batch, as a new fold under
    ``folded/upto=<batch>``; later reads start from it.  Returns the batch
    id folded up to (None when there is nothing to fold)."""
    rows = _dedup_rows(spark, changes, folded)
    upto = rows.agg(F.max("batch_id")).first()[0]
    if upto is None or upto == _newest_fold(spark, folded):
        return upto
    (_latest_by_batch(rows).select(*_DEDUP_COLUMNS, "batch_id").write.mode("errorifexists")
     .parquet(f"{folded.rstrip('/')}/upto={upto}"))
    return upto


LATEST_COLUMNS = ["icao24", "last_contact", "callsign", "origin_country", "longitude",
                  "latitude", "baro_altitude", "on_ground", "velocity", "true_track",
                  "vertical_rate", "squawk"]
_ORDER = ["last_contact", "timestamp", "partition", "offset"]


def latest_by_key(rows: DataFrame) -> DataFrame:
    """One row per icao24: greatest last_contact, then later timestamp, larger
    partition, larger offset."""
    w = Window.partitionBy("icao24").orderBy(*[F.col(c).desc_nulls_last() for c in _ORDER])
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def start_latest_state(messages: DataFrame, state: str, checkpoint: str,
                       trigger: str | None = None, keep_versions: int = 2) -> StreamingQuery:
    """Upsert each batch's newest record per aircraft into the state table.

    The merge keeps the newest row per key, so replaying a batch or
    splitting input differently gives the same table.  Each merge writes a
    new version; versions this run wrote and then superseded are removed,
    keeping the newest ``keep_versions`` for readers still on them."""
    check_outside(checkpoint, state)
    keyed = _observation_key(messages).where(F.col("icao24") != "").select(
        *LATEST_COLUMNS, "timestamp", "partition", "offset")
    written: list[int] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        written.append(merge_state_version(spark, state, latest_by_key(batch), latest_by_key))
        while len(written) > keep_versions:
            drop_version(spark, state, written.pop(0))

    writer = keyed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return with_trigger(writer, trigger).start()


def current_state(spark: SparkSession, state: str) -> DataFrame:
    """The newest version of the latest-state table."""
    v = latest_version(spark, state)
    return spark.read.parquet(f"{state.rstrip('/')}/version={v}").select(*LATEST_COLUMNS)
