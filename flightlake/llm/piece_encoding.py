"""SentencePiece encoding that keeps the place of every piece in the source text.

The library normalises a text by the longest-prefix rules of the model's
character map and splits it into pieces.  Where decoding gives back the text
itself, pieces follow one another without a gap and their byte lengths are
their places; otherwise the alignment that the library records while
normalising projects each piece to the source.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.words import slices
from flightlake.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
_SPACE = "▁"  # stands for a space inside pieces


def piece_widths(model: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    """Bytes of source text that each piece stands for where nothing is normalised."""
    return np.array([1 if model.is_byte(i) else len(model.id_to_piece(i).replace(_SPACE, " ").encode())
                     for i in range(model.get_piece_size())], np.int64)


def source_spans(model: sentencepiece.SentencePieceProcessor, widths: np.ndarray, text: str, ids: np.ndarray,
                 decoded: str) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte in the UTF-8 text of each piece.

    A piece that stands for no source character of its own, such as the space
    put before a text, has an empty span.
    """
    size = len(text.encode())
    ends = np.cumsum(widths[ids])
    if decoded == text and len(ids):
        ends -= ends[-1] - size
        if ends[0] >= 0:
            return np.maximum(np.concatenate(([0], ends[:-1])), 0), ends
    at = np.concatenate(([0], np.cumsum([len(c.encode()) for c in text]))).astype(np.int64)
    places = np.array(model.encode_as_offset_mapping(text)["offsets"], np.int64).reshape(-1, 2)
    return at[places[:, 0]], at[places[:, 1]]


def encode_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text without begin or end ids, and decode it again.

    Returns per row the id, ``ids``, ``begins`` and ``ends`` (each piece's bytes
    in the UTF-8 text) and ``decoded``.  Null texts count as empty and have no
    pieces.  The model file is read once and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(batches):
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        widths = piece_widths(model)
        numbers = pa.list_(pa.int32())
        for batch in slices(batches, rows=100):
            texts = batch.column("text").fill_null("").to_pylist()
            ids = [np.array(x, np.int32) for x in model.encode(texts, num_threads=1)]
            decoded = [model.decode(x.tolist()) for x in ids]
            spans = [source_spans(model, widths, *row) for row in zip(texts, ids, decoded)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), pa.array(ids, numbers), pa.array([a.astype(np.int32) for a, _ in spans], numbers),
                 pa.array([b.astype(np.int32) for _, b in spans], numbers), pa.array(decoded, pa.string())],
                ["_id", "ids", "begins", "ends", "decoded"])

    source = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
    kind = source.schema["_id"].dataType.simpleString()
    return source.mapInArrow(
        rows, f"_id {kind}, ids array<int>, begins array<int>, ends array<int>, decoded string").withColumnRenamed(
        "_id", id_column)


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoding_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, for every document."""
    made = encode_texts(spark.read.parquet(table_path(root, "documents")), model_path())
    return made.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("covered_bytes"))
