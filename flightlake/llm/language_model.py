"""Hidden Markov language model over a whole corpus.

A latent state follows the text word by word; it chooses the class of each
word (its ending, which tells language, register and kind of markup), and the
class chooses the word from all words of the corpus that have it.  The state
part has a fixed size; the word part is the complete table of word counts,
which grows with the corpus and stays distributed.

The states are trained by Baum-Welch: each task computes expected counts over
its share of the training texts and Spark adds them up.  Texts are scored by
the scaled forward recursion over their whole length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.labels import lowest_by_hash
from flightlake.llm.once import written
from flightlake.llm.words import FOLDED, HashTable, Words, gathered, mix, slices, split_words
from flightlake.sources.tables import table_path

CLASSES = 1 << 16
STATES = 8
#: Words with at least this share of all tokens are counted in the tasks, so at
#: most 1 / COMMON_SHARE of them are broadcast; the others are joined.
COMMON_SHARE = 1e-6
#: Documents whose texts give the states their starting point.
WARM_DOCUMENTS = 2000
WARM_ROUNDS = 25
ROUNDS = 2
_SEGMENT = 128
_COUNT_BLOCK = 4_000_000
_PRIOR = 200.0


class Model(NamedTuple):
    start: np.ndarray  # states
    move: np.ndarray   # states x states
    emit: np.ndarray   # classes x states


def word_classes(words: Words) -> np.ndarray:
    """Class of each word: a hash of its last four bytes; 0 is kept for text ends."""
    tail = np.zeros(len(words.hashes), np.uint64)
    for k in range(1, 5):
        at = words.ends - k
        byte = FOLDED[words.data[np.maximum(at, 0)]]
        tail = tail * np.uint64(257) + np.where(at >= words.starts, byte, np.uint64(0))
    return (mix(tail) % np.uint64(CLASSES - 1)).astype(np.int64) + 1


def expected_counts(model: Model, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of starts, moves and emissions over class sequences.

    Long texts are cut into segments that are worked on side by side; a later
    segment starts from the model's long-run share of each state.
    """
    states = len(model.start)
    share = np.linalg.matrix_power(model.move, 256)[0]
    parts, first = [], []
    for text in texts:
        for at in range(0, len(text), _SEGMENT):
            parts.append(text[at:at + _SEGMENT])
            first.append(at == 0)
    start, move, emit = np.zeros(states), np.zeros((states, states)), np.zeros((CLASSES, states))
    order = np.argsort([-len(p) for p in parts], kind="stable")
    for block in range(0, len(order), 4096):
        chosen = order[block:block + 4096]
        sizes = np.array([len(parts[i]) for i in chosen])
        seen = np.zeros((sizes[0], len(chosen)), np.int64)
        for row, i in enumerate(chosen):
            seen[:sizes[row], row] = parts[i]
        active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(sizes[0])]
        likely = model.emit[seen].astype(np.float32)
        forward = np.zeros_like(likely)
        begins = np.array([first[i] for i in chosen])
        step = np.where(begins[:, None], model.start, share).astype(np.float32)
        move32 = model.move.astype(np.float32)
        for t, n in enumerate(active):
            step = (step if t == 0 else step[:n] @ move32) * likely[t, :n]
            step /= step.sum(1, keepdims=True)
            forward[t, :n] = step
        back = np.ones((len(chosen), states), np.float32)
        for t in range(sizes[0] - 1, -1, -1):
            n = active[t]
            weight = forward[t, :n] * back[:n]
            weight /= weight.sum(1, keepdims=True)
            if t:
                ahead = likely[t, :n] * back[:n]
                reach = ahead @ move32.T
                scale = (forward[t - 1, :n] * reach).sum(1, keepdims=True)
                move += model.move * (forward[t - 1, :n].T @ (ahead / scale))
                back[:n] = reach / reach.sum(1, keepdims=True)
            else:
                start += weight[begins[:n]].sum(0)
            likely[t, :n] = weight
        inside = np.arange(sizes[0])[:, None] < sizes
        kinds = seen[inside]
        for k in range(states):
            emit[:, k] += np.bincount(kinds, likely[..., k][inside], CLASSES)
    return start, move, emit


def fitted(start: np.ndarray, move: np.ndarray, emit: np.ndarray, usual: np.ndarray) -> Model:
    """Parameters from counts, drawn towards the corpus-wide class shares ``usual``."""
    return Model((start + 1) / (start + 1).sum(), (move + 1) / (move + 1).sum(1, keepdims=True),
                 (emit + _PRIOR * usual[:, None]) / (emit.sum(0) + _PRIOR))


def warm_start(texts: list[np.ndarray], usual: np.ndarray, states: int) -> Model:
    """States that begin at texts as unlike each other as the sample allows."""
    texts = [t for t in texts if len(t) > 1] or [np.zeros(1, np.int64)]
    longest = max(texts, key=len)
    seeds, near = [longest], np.zeros(len(texts))
    for _ in range(states - 1):
        known = np.zeros(CLASSES, bool)
        known[seeds[-1]] = True
        near = np.maximum(near, [known[t].mean() for t in texts])
        seeds.append(texts[int(np.argmin(near - np.minimum([len(t) for t in texts], 200) / 400))])
    emit = np.stack([np.bincount(t, minlength=CLASSES) for t in seeds], 1).astype(float)
    model = fitted(np.zeros(states), np.eye(states) * 50, emit, usual)
    for _ in range(WARM_ROUNDS):
        model = fitted(*expected_counts(model, texts), usual)
    return model


def log10_likelihood(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Scaled forward recursion: the exact log10 probability of each class sequence."""
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    flat = np.concatenate(texts)
    at = (np.cumsum(sizes) - sizes)[order]
    ordered = sizes[order]
    total = np.zeros(len(texts))
    step = np.tile(model.start, (len(texts), 1))
    ends = np.searchsorted(-ordered, -np.arange(ordered[0]), side="left")
    for t, n in enumerate(ends.tolist()):
        step = (step if t == 0 else step[:n] @ model.move) * model.emit[flat[at[:n] + t]]
        scale = step.sum(1)
        total[:n] += np.log10(scale)
        step /= scale[:, None]
    out = np.empty(len(texts))
    out[order] = total
    return out


def _count_words(docs: DataFrame) -> DataFrame:
    """``word, n, class`` of all words; the end of a text is word 0."""
    def count(batches):
        held, kinds, total, texts = [], [], 0, 0

        def flush():
            values, first, n = np.unique(np.concatenate(held), return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(values.view(np.int64)), pa.array(n), pa.array(np.concatenate(kinds)[first])],
                ["word", "n", "class"])

        for batch in slices(batches):
            words = split_words(batch.column("text"))
            held.append(words.hashes)
            kinds.append(word_classes(words))
            total += len(words.hashes)
            texts += batch.num_rows
            if total >= _COUNT_BLOCK:
                yield flush()
                held, kinds, total = [], [], 0
        if held:
            yield flush()
        if texts:
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (0, texts, 0)],
                                             ["word", "n", "class"])

    return docs.select("text").mapInArrow(count, "word long, n long, class long").groupBy("word").agg(
        F.sum("n").alias("n"), F.first("class").alias("class"))


def _encode(docs: DataFrame, common, weight) -> DataFrame:
    """Texts as class sequences, with what their common words add to the score."""
    def rows(batches):
        table, counts = HashTable(common.value[0]), np.append(common.value[1], 0)
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            kinds, place, at = word_classes(words), table.find(words.hashes), words.offsets
            logs = np.concatenate(([0.0], np.cumsum(np.log10(counts[place] + 1.0))))
            spread = np.concatenate(([0.0], np.cumsum(weight.value[kinds])))
            known = np.concatenate(([0], np.cumsum(place >= 0)))
            rare = np.flatnonzero(place < 0)
            cut = np.searchsorted(rare, at)
            end = np.log10(common.value[2] + 1.0), weight.value[0], int(common.value[2] > 0)
            yield pa.RecordBatch.from_arrays([
                batch.column("_id"), batch.column("held_out"),
                pa.array([np.append(kinds[a:b], 0).astype(np.uint16).tobytes() for a, b in zip(at, at[1:])],
                         pa.binary()),
                pa.array(np.diff(at) + 1), pa.array(np.diff(known[at]) + end[2]),
                pa.array(np.diff(logs[at]) + end[0]), pa.array(np.diff(spread[at]) + end[1]),
                pa.ListArray.from_arrays(pa.array(cut.astype(np.int32)),
                                         pa.array(words.hashes[rare].view(np.int64)))],
                ["_id", "held_out", "kinds", "n_tokens", "known", "logs", "spread", "rare"])

    kind = docs.schema["_id"].dataType.simpleString()
    return docs.select("text", "_id", "held_out").mapInArrow(
        rows, f"_id {kind}, held_out boolean, kinds binary, n_tokens long, known long, logs double, "
              "spread double, rare array<long>")


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint16).astype(np.int64) for x in column]


def _baum_welch(texts: DataFrame, model: Model, usual: np.ndarray) -> Model:
    """One round over all training texts; tasks emit counts, Spark adds them."""
    states = len(model.start)
    shared = texts.sparkSession.sparkContext.broadcast(model)
    names = [f"s{k}" for k in range(states)]

    def rows(batches):
        total = None
        for batch in slices(batches):
            found = expected_counts(shared.value, _sequences(batch.column("kinds")))
            total = found if total is None else tuple(a + b for a, b in zip(total, found))
        if total is not None:
            table = np.concatenate((total[2], total[1], total[0][None]))
            used = np.flatnonzero(table.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(table[used, k]) for k in range(states)]],
                                             ["row", *names])

    sums = gathered(texts.select("kinds").mapInArrow(rows, "row long, " + ", ".join(f"{x} double" for x in names)).groupBy(
        "row").agg(*[F.sum(x).alias(x) for x in names]))
    table = np.zeros((CLASSES + states + 1, states))
    table[sums["row"]] = np.stack([sums[x] for x in names], 1)
    return fitted(table[-1], table[CLASSES:-1], table[:CLASSES], usual)


def score_texts(docs: DataFrame, held_out, id_column: str = "doc_id", text_column: str = "text",
                states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Train on the rows where ``held_out`` is not true and score every row.

    Tokens are the words of a text, A-Z in lower case, and one text end; null
    texts count as empty.  Returns per row the id, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under add-one word frequencies) and ``score`` (log10
    probability under the model, over the same words plus one unseen word per
    class).
    """
    spark = docs.sparkSession
    source = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("_id"),
                         F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = written(_count_words(source.where("not held_out")), "word-counts")
    totals = gathered(counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")))
    tokens, distinct = int(totals["n"].sum()), int(totals["v"].sum())
    spread = np.ones(CLASSES)
    spread[totals["class"]] += totals["n"] + totals["v"]
    often = gathered(counts.where((F.col("n") >= COMMON_SHARE * tokens) & (F.col("word") != 0)).select("word", "n"))
    keys = often["word"].view(np.uint64)
    order = np.argsort(keys)
    ends = int(totals["n"][totals["class"] == 0].sum())
    common = spark.sparkContext.broadcast((keys[order], often["n"][order], ends))
    texts = written(_encode(source, common, spark.sparkContext.broadcast(np.log10(spread))).withColumn(
        "row", F.monotonically_increasing_id()), "class-sequences")

    usual = spread / spread.sum()
    training = texts.where("not held_out")
    sample = lowest_by_hash(training.select("kinds", F.xxhash64("row").alias("key")), "key", WARM_DOCUMENTS, ends).toArrow()
    model = warm_start(_sequences(sample["kinds"]), usual, states)
    for _ in range(rounds):
        model = _baum_welch(training, model, usual)
    final = spark.sparkContext.broadcast(model)

    def likelihoods(batches):
        for batch in batches:
            if batch.num_rows:
                path = log10_likelihood(final.value, _sequences(batch.column("kinds")))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i) for i in range(1, batch.num_columns)], pa.array(path)],
                    [*batch.schema.names[1:], "path"])

    fields = "row", "_id", "held_out", "n_tokens", "known", "logs", "spread"
    kinds = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in fields)
    paths = texts.select("kinds", *fields).mapInArrow(likelihoods, f"{kinds}, path double")
    rare = texts.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word").groupBy(
        "row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("found"))
    logs = F.col("logs") + F.coalesce("more", F.lit(0.0))
    return paths.join(rare, "row", "left").select(
        F.col("_id").alias(id_column), "held_out", "n_tokens",
        (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (logs - F.col("spread") + F.col("path")).alias("score"))


def corpus_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; one in seven, by checksum of its id, is kept out of training."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
