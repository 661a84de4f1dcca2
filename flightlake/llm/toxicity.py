"""Toxic passages by maximum-scoring segment search.

Every word has a log-odds of standing in a toxic text.  It is estimated from
labelled texts with Dirichlet priors: the prior of a word is what its longest
known beginning says, the prior of that the next shorter one, and so on, so
inflected and compound forms of a toxic word are known too.  A word that stands
in just the texts of its beginning is no further evidence and has its log-odds.

A linear-time scan over the log-odds finds every passage that adds up to more
than any of its parts.  How high such passages score in clean texts follows an
extreme-value law in the text's length; it turns scores into significance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.labels import labelled_sample
from flightlake.llm.words import FOLDED, LETTERS, HashTable, Words, gathered, hash_spans, mix, slices, split_words
from flightlake.sources.tables import table_path

#: At most so many labelled rows are learnt from, the same ones in every run.
TRAIN_ROWS = 40_000
#: Bytes of a word's beginning that are counted on their own, then whole words.
BEGINNINGS = (3, 4, 5, 6, 7, 8, 10)
#: Weight of the prior, in texts.
PRIOR = 4.0
#: Taken off each word's log-odds, so that ordinary text adds up to less than nothing.
DRIFT = 0.5


class Model(NamedTuple):
    keys: np.ndarray    # sorted hashes of words and beginnings
    odds: np.ndarray    # their log-odds
    decay: float        # extreme-value law of passage scores in clean text
    volume: float
    slope: float        # from significance to the probability of the label
    offset: float


def word_keys(words: Words) -> np.ndarray:
    """Hashes of each word's beginnings and the whole word; 0 where it is too short.

    Only letters and digits count, A-Z in lower case.
    """
    kept = np.flatnonzero(LETTERS[words.data])
    data = words.data[kept]
    starts, ends = np.searchsorted(kept, words.starts), np.searchsorted(kept, words.ends)
    out = np.zeros((len(starts), len(BEGINNINGS) + 1), np.uint64)
    for k, size in enumerate(BEGINNINGS):
        long = ends - starts > size
        out[long, k] = mix(hash_spans(data, starts[long], starts[long] + size, FOLDED) + np.uint64(k + 1))
    solid = ends > starts
    out[solid, -1] = hash_spans(data, starts[solid], ends[solid], FOLDED)
    return out


def _count(docs: DataFrame) -> DataFrame:
    """``root, key, parent, level, n, toxic``: texts with each word or beginning.

    All words with the same shortest beginning have the same ``root``.
    """
    def rows(batches):
        for batch in slices(batches, rows=4000):
            words = split_words(batch.column("text"))
            keys = word_keys(words)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
            label = batch.column("label").to_numpy()
            for level in range(keys.shape[1]):
                used = np.flatnonzero(keys[:, level])
                pairs = mix(keys[used, level]) ^ mix(doc[used].astype(np.uint64))
                used = used[np.unique(pairs, return_index=True)[1]]
                found, first, place = np.unique(keys[used, level], return_index=True, return_inverse=True)
                above = keys[used[first], :level]
                parent = np.zeros(len(found), np.uint64)
                for k in range(level):
                    parent = np.where(above[:, k] != 0, above[:, k], parent)
                root = np.where(keys[used[first], 0] != 0, keys[used[first], 0], found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(root.view(np.int64)), pa.array(found.view(np.int64)), pa.array(parent.view(np.int64)),
                     pa.array(np.full(len(found), level)), pa.array(np.bincount(place, minlength=len(found))),
                     pa.array(np.bincount(place, label[doc[used]], len(found)).astype(np.int64))],
                    ["root", "key", "parent", "level", "n", "toxic"])

    return docs.select("text", "label").mapInArrow(
        rows, "root long, key long, parent long, level long, n long, toxic long").groupBy(
        "root", "key", "parent", "level").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))


def log_odds(counts: dict[str, np.ndarray], texts: int, toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and log-odds of all entries that say more than their prior.

    ``counts`` holds whole families: with an entry also all its beginnings.
    """
    base = (toxic + 0.5) / (texts + 1)
    keys, rates, seen = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0, np.int64)
    out = [(keys, rates)]
    for level in range(len(BEGINNINGS) + 1):
        own = counts["level"] == level
        key, parent = [counts[c][own].view(np.uint64) for c in ("key", "parent")]
        n, prior, above = counts["n"][own], np.full(len(key), base), np.zeros(len(key), np.int64)
        if len(keys):
            at = np.minimum(np.searchsorted(keys, parent), len(keys) - 1)
            known = keys[at] == parent
            prior, above = np.where(known, rates[at], base), np.where(known, seen[at], 0)
        rate = np.where(n == above, prior, (counts["toxic"][own] + PRIOR * prior) / (n + PRIOR))
        out.append((key[n != above], rate[n != above]))
        keys, rates, seen = [np.concatenate(x) for x in ((keys, key), (rates, rate), (seen, n))]
        order = np.argsort(keys)
        keys, rates, seen = keys[order], rates[order], seen[order]
    keys, rates = [np.concatenate(x) for x in zip(*out)]
    return keys, np.log(rates / (1 - rates)) - np.log(base / (1 - base))


def _learn(counting: DataFrame, texts: int, toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and log-odds from all counts; each task works on whole families of words."""
    def rows(batches):
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            keys, odds = log_odds({c: table[c].to_numpy() for c in table.column_names}, texts, toxic)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(odds)], ["key", "odds"])

    found = gathered(_count(counting).repartition("root").drop("root").mapInArrow(rows, "key long, odds double"))
    keys = found["key"].view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["odds"][order]


def word_scores(words: Words, table: HashTable, odds: np.ndarray) -> np.ndarray:
    """Log-odds of each word less the drift: by the whole word, else its longest known beginning."""
    out = np.zeros(len(words.hashes))
    keys = word_keys(words)
    for k in range(keys.shape[1]):
        place = table.find(keys[:, k])
        known = (place >= 0) & (keys[:, k] != 0)
        out[known] = odds[place[known]]
    return out - DRIFT


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, end, score)``, in time linear in the text.

    Each segment links to the last one before it that starts from a lower sum;
    those in between start no lower, so no later search has to look at them.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, link
    for i in np.flatnonzero(scores > 0).tolist():
        first, low, high, j = i, float(sums[i]), float(sums[i + 1]), len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                found.append((first, i + 1, low, high, j))
                break
            # From the start of that segment to here adds up to more than either part.
            first, _, low, _, link = found[j]
            del found[j:]
            j = link
    return [(a, b, high - low) for a, b, low, high, _ in found]


def significance(scores: np.ndarray, decay: float, volume: float) -> tuple[float, list[tuple[int, int, float]]]:
    """Summed significance of a text, and its passages with theirs.

    The significance of a passage is minus the logarithm of how many as high
    are expected in clean text of this length; only positive ones count.
    """
    size = np.log(volume * max(len(scores), 1))
    passages = [(a, b, decay * s - size) for a, b, s in maximal_segments(scores) if decay * s > size]
    return sum(x for _, _, x in passages), passages


def extreme_value_law(highest: np.ndarray, sizes: np.ndarray) -> tuple[float, float]:
    """Likeliest ``decay, volume`` when P(highest <= s) = exp(-volume * size * exp(-decay * s))."""
    best = (-np.inf, 1.0, 1.0)
    for decay in np.geomspace(0.1, 10, 80):
        volume = len(highest) / np.sum(sizes * np.exp(-decay * highest))
        best = max(best, (len(highest) * np.log(decay * volume) - decay * highest.sum(), decay, volume))
    return best[1], best[2]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, by Newton's method."""
    w = np.zeros(2)
    rows = np.stack([x, np.ones(len(x))], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ w))
        curve = rows.T @ (rows * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        w += np.clip(np.linalg.solve(curve, rows.T @ (y - p) - 0.01 * w), -2, 2)
    return float(w[0]), float(w[1])


def train(sample: DataFrame) -> Model:
    """Learn the log-odds on three quarters of ``text, key, label`` and calibrate on the rest."""
    counting, testing = sample.where("pmod(key, 4) > 0"), sample.where("pmod(key, 4) = 0")
    texts, toxic = counting.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    keys, odds = _learn(counting, texts, toxic)
    shared = sample.sparkSession.sparkContext.broadcast((keys, odds))

    def highest(batches):
        table = HashTable(shared.value[0])
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            scores, at = word_scores(words, table, shared.value[1]), words.offsets
            tops = [[s for _, _, s in maximal_segments(scores[a:b])] for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(tops, pa.list_(pa.float64())), pa.array(np.diff(at)), batch.column("label")],
                ["tops", "size", "label"])

    seen = gathered(testing.select("text", "label").mapInArrow(highest, "tops array<double>, size long, label int"))
    label = seen["label"].astype(float)
    if len(np.unique(label)) < 2:
        return Model(keys, odds, 1.0, 1.0, 1.0, float(np.log((toxic + 0.5) / (texts - toxic + 0.5))))
    sizes = np.maximum(seen["size"], 1).astype(float)
    highest_seen = np.array([max(t, default=0.0) for t in seen["tops"]])
    decay, volume = extreme_value_law(highest_seen[label == 0], sizes[label == 0])
    total = np.array([np.maximum(decay * np.asarray(t) - np.log(volume * n), 0).sum() if len(t) else 0.0
                      for t, n in zip(seen["tops"], sizes)])
    return Model(keys, odds, decay, volume, *_logistic(np.log1p(total), label))


def find_toxic(docs: DataFrame, labels: DataFrame, label_column: str, held_out: Column,
               id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """Score every text and list its significant toxic passages.

    ``held_out`` is a condition on the id column, which both tables have; no
    label of such a row is used.  Returns per row the id, ``held_out``,
    ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and
    ``passages`` (first and end byte in the UTF-8 text, and significance).
    Null and empty texts have no passages and the score of a text without any.
    """
    source = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("_id"),
                         F.coalesce(held_out, F.lit(False)).alias("held_out"))
    known = labels.where(~F.coalesce(held_out, F.lit(False))).select(
        F.col(id_column).alias("_id"), F.col(label_column).alias("label"))
    model = docs.sparkSession.sparkContext.broadcast(train(labelled_sample(source, known, TRAIN_ROWS)))

    def rows(batches):
        m = model.value
        table = HashTable(m.keys)
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            values, at = word_scores(words, table, m.odds), words.offsets
            totals, passages = [], []
            for i, (a, b) in enumerate(zip(at, at[1:])):
                total, found = significance(values[a:b], m.decay, m.volume)
                totals.append(total)
                passages.append([{"begin": int(words.starts[a + x] - words.texts[i]),
                                  "end": int(words.ends[a + y - 1] - words.texts[i]), "significance": s}
                                 for x, y, s in found])
            score = 1 / (1 + np.exp(-(m.slope * np.log1p(totals) + m.offset)))
            kind = pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("significance", pa.float64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("held_out"), pa.array(score), pa.array(passages, pa.list_(kind))],
                ["_id", "held_out", "score", "passages"])

    kind = source.schema["_id"].dataType.simpleString()
    return source.mapInArrow(
        rows, f"_id {kind}, held_out boolean, score double, "
              "passages array<struct<begin: long, end: long, significance: double>>").select(
        F.col("_id").alias(id_column), "held_out", "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents; one in five, by checksum of its id, is never learnt from."""
    docs, labels = [spark.read.parquet(table_path(root, t)) for t in ("documents", "labels")]
    return find_toxic(docs, labels, "toxic", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
