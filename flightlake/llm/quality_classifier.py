"""Quality classifier: logistic regression on hashed word n-grams.

Features are runs of one and two words, and of one to three word shapes.  A
shape keeps the kinds of characters in a word and whether the word repeats the
one before, so markup noise and repetition are recognised in words never seen.

Training follows the regularised leader (FTRL-proximal): documents are dealt
to a fixed number of shards, every shard is one task, and the shards' weights
are averaged.  Scoring is a sparse dot product of weights and feature shares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.labels import labelled_sample
from flightlake.llm.words import gathered, hash_spans, mix, slices, split_words
from flightlake.sources.tables import table_path

FEATURES = 1 << 18
#: At most so many labelled rows are learnt from, the same ones in every run.
TRAIN_ROWS = 16_000
SHARDS = 8
EPOCHS = 4

_SHAPE = np.arange(1, 257, dtype=np.uint64)
_SHAPE[97:123] = _SHAPE[128:] = 1   # lower case and all letters beyond ASCII
_SHAPE[65:91] = 2
_SHAPE[48:58] = 3


def feature_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all n-grams of each text, with offsets per text."""
    words = split_words(texts)
    at, n = words.offsets, len(words.hashes)
    kinds = _SHAPE[words.data]
    changed = np.ones(len(kinds), bool)
    changed[1:] = kinds[1:] != kinds[:-1]
    changed[words.starts] = True
    kept = np.flatnonzero(changed)
    shapes = hash_spans(words.data[kept], np.searchsorted(kept, words.starts),
                        np.searchsorted(kept, words.ends), _SHAPE)
    again = np.zeros(n, np.uint64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    first = np.zeros(n + 1, bool)
    first[at] = True
    again[first[:n]] = 0
    shapes = mix(shapes + again)

    def after(x: np.ndarray, steps: int) -> np.ndarray:
        """The value ``steps`` words later in the same text, else 0."""
        out = np.zeros(n, np.uint64)
        out[:max(n - steps, 0)] = x[steps:]
        for k in range(1, steps + 1):
            edge = at[1:] - k
            out[edge[edge >= at[:-1]]] = 0
        return out

    one, three = np.uint64(1), np.uint64(3)
    following = after(shapes, 1)
    grams = (words.hashes, mix(words.hashes * three + after(words.hashes, 1)), shapes * three,
             mix(shapes * three + following + one), mix(mix(shapes + following * three) + after(shapes, 2)))
    places = np.stack([(g >> np.uint64(40)) % np.uint64(FEATURES - 1) + one for g in grams], 1)
    return places.astype(np.int32).ravel(), at * len(grams)


def _examples(docs: DataFrame) -> DataFrame:
    """``key, label, places, shares`` of each training text."""
    def rows(batches):
        for batch in slices(batches):
            places, at = feature_places(batch.column("text"))
            found = [np.unique(places[a:b], return_counts=True) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"),
                 pa.array([x for x, _ in found], pa.list_(pa.int32())),
                 pa.array([np.sqrt(n / max(n.sum(), 1)) for _, n in found], pa.list_(pa.float64()))],
                ["key", "label", "places", "shares"])

    return docs.select("text", "key", "label").mapInArrow(
        rows, "key long, label int, places array<int>, shares array<double>")


def follow_leader(examples: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = EPOCHS,
                  rate: float = 0.5, l1: float = 0.02, l2: float = 1.0) -> np.ndarray:
    """FTRL-proximal weights for ``(label, places, values)`` examples; place 0 is the bias."""
    z, n, w = np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(FEATURES)
    for _ in range(epochs):
        for label, places, values in examples:
            error = 1 / (1 + np.exp(-np.clip(w[places] @ values, -30, 30))) - label
            g = error * values
            before = n[places]
            after = before + g * g
            z[places] += g - (np.sqrt(after) - np.sqrt(before)) / rate * w[places]
            n[places] = after
            pull = z[places]
            w[places] = np.where(np.abs(pull) <= l1, 0.0,
                                 -(pull - np.sign(pull) * l1) / ((1 + np.sqrt(after)) / rate + l2))
    return w


def train(docs: DataFrame) -> np.ndarray:
    """Average FTRL weights of the shards over rows ``text, key, label``."""
    def learn(batches):
        rows = sorted((r for b in batches for r in zip(
            b.column("key").to_pylist(), b.column("label").to_pylist(), b.column("places"), b.column("shares"))),
            key=lambda r: r[:2])
        if rows:
            w = follow_leader([(label, np.append(places.values.to_numpy(), 0), np.append(shares.values.to_numpy(), 1.0))
                               for _, label, places, shares in rows])
            used = np.flatnonzero(w)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(used, FEATURES)), pa.array(np.append(w[used], 1.0) * len(rows))], ["place", "w"])

    weights = gathered(_examples(docs).repartition(SHARDS, F.pmod("key", F.lit(SHARDS))).mapInArrow(
        learn, "place long, w double").groupBy("place").agg(F.sum("w").alias("w")))
    out = np.zeros(FEATURES + 1)
    out[weights["place"]] = weights["w"]
    return out[:FEATURES] / max(out[FEATURES], 1)


def classify(docs: DataFrame, labels: DataFrame, label_column: str, held_out: Column,
             id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.3) -> DataFrame:
    """Score every text with a model of the labels of rows not held out.

    ``held_out`` is a condition on the id column, which both tables have.

    Returns per row the id, ``held_out``, ``score`` (0 to 1; null and empty
    texts get the score of the bias alone) and ``predicted`` (1 from
    ``threshold`` on).  Without any usable label every score is 0.5.
    """
    source = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("_id"),
                         F.coalesce(held_out, F.lit(False)).alias("held_out"))
    weights = docs.sparkSession.sparkContext.broadcast(train(labelled_sample(
        source, labels.where(~F.coalesce(held_out, F.lit(False))).select(
            F.col(id_column).alias("_id"), F.col(label_column).alias("label")), TRAIN_ROWS)))

    def rows(batches):
        for batch in slices(batches):
            places, at = feature_places(batch.column("text"))
            score = np.full(batch.num_rows, weights.value[0])
            for i, (a, b) in enumerate(zip(at, at[1:])):
                found, n = np.unique(places[a:b], return_counts=True)
                score[i] += weights.value[found] @ np.sqrt(n / max(n.sum(), 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("held_out"), pa.array(1 / (1 + np.exp(-score)))],
                ["_id", "held_out", "score"])

    kind = source.schema["_id"].dataType.simpleString()
    return source.mapInArrow(rows, f"_id {kind}, held_out boolean, score double").select(
        F.col("_id").alias(id_column), "held_out", "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of all documents; one in five, by checksum of its id, is never learnt from."""
    docs, labels = [spark.read.parquet(table_path(root, t)) for t in ("documents", "labels")]
    return classify(docs, labels, "quality", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
