"""Training-corpus pipeline: from raw documents to encoded texts.

Each stage takes the documents that the stage before it kept.  All but the last
return documents with the same columns; the last returns their token ids, with
the bytes of the text that each token stands for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.llm.decontamination import without_passages
from flightlake.llm.jaccard_join import one_per_component
from flightlake.llm.piece_encoding import encode_texts, model_path
from flightlake.llm.pseudonyms import hide_personal_data
from flightlake.llm.quality_rules import keep_good
from flightlake.session import work_path
from flightlake.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the quality rules and their host's record reject."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_component(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    return without_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def hide_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return hide_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids with their source bytes."""
    return encode_texts(docs, model_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_leaks),
    ("personal data", hide_people),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
