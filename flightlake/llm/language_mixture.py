"""Language identification by mixtures of languages.

Every language has a model of the bytes in its words: the likelihood of a byte
after the three before it, counted over all labelled texts and smoothed by how
often the language uses the byte at all.  A text is a mixture: each word was
drawn from one of its languages.  Expectation-maximisation estimates the
languages' shares.  A language stays in the set only where it raises the text's
likelihood by more than its penalty, so a few odd words do not add one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.words import FOLDED, LETTERS, byte_slices, gathered, hash_spans, mix, text_bytes
from flightlake.sources.tables import table_path

#: The language of texts without letters, and of all texts when none was learnt.
UNKNOWN = "und"
#: Hashed places of byte sequences; a language's model takes 1 MB.
PLACES = 1 << 17
#: Weight of a language's plain byte frequencies, in observations.
SMOOTHING = 5.0
ROUNDS = 12
_LETTER = LETTERS.copy()
_LETTER[48:58] = False
#: Tables of a model: sequences of four bytes, of three, and single bytes.
_SIZES = (PLACES, PLACES, 256)


class Languages(NamedTuple):
    """Names, shares of the training texts, and a row of counts per language."""

    names: list[str]
    shares: np.ndarray
    sequences: np.ndarray
    contexts: np.ndarray
    letters: np.ndarray


class WordTable(NamedTuple):
    """Words of a batch: text i's are ``word[at[i]:at[i + 1]]``, places among the
    distinct words; ``codes`` are the distinct words' places in the three tables,
    one column per byte, word j's from column ``first[j]`` on."""

    word: np.ndarray
    at: np.ndarray
    codes: np.ndarray
    first: np.ndarray


def letter_words(texts: pa.Array) -> WordTable:
    """Split texts into runs of letters, A-Z lower-cased; all characters beyond ASCII count."""
    data, at = text_bytes(texts)
    letter = np.concatenate(([False], _LETTER[data], [False]))
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(letter[1:-1] & (~letter[:-2] | edge[:-1]))
    ends = np.flatnonzero(letter[1:-1] & (~letter[2:] | edge[1:])) + 1
    _, once, word = np.unique(hash_spans(data, starts, ends, FOLDED), return_index=True, return_inverse=True)

    # Each distinct word is followed by a blank, and starts after three of them.
    sizes = ends[once] - starts[once] + 1
    first = np.cumsum(sizes) - sizes
    inner = np.arange(sizes.sum()) - np.repeat(first, sizes)
    source = np.repeat(starts[once], sizes) + inner
    last = inner == np.repeat(sizes, sizes) - 1

    def before(k: int) -> np.ndarray:
        out = np.zeros(len(source), np.uint64)
        there = (inner >= k) & ~last if k == 0 else inner >= k
        out[there] = FOLDED[data[source[there] - k]] - np.uint64(1)
        return out

    byte, context = before(0), before(1) | before(2) << np.uint64(8) | before(3) << np.uint64(16)
    places = np.uint64(PLACES)
    codes = np.stack([mix(context << np.uint64(8) | byte) % places, mix(context) % places, byte]).astype(np.int64)
    return WordTable(word, np.searchsorted(starts, at), codes, first)


def learn_languages(docs: DataFrame) -> Languages:
    """Count byte sequences over all rows ``text, lang``; nothing is sampled."""
    def rows(batches):
        totals: dict[str, list[np.ndarray]] = {}
        texts: dict[str, int] = {}
        for batch in byte_slices(batches):
            words = letter_words(batch.column("text"))
            names = np.array(batch.column("lang").to_pylist(), object)
            spans = np.diff(np.append(words.first, words.codes.shape[1]))
            for name in set(names):
                rows_of = names == name
                texts[name] = texts.get(name, 0) + int(rows_of.sum())
                often = np.bincount(words.word[np.repeat(rows_of, np.diff(words.at))], minlength=len(words.first))
                weight = np.repeat(often, spans)
                held = totals.setdefault(name, [np.zeros(size, np.int64) for size in _SIZES])
                for table, codes, size in zip(held, words.codes, _SIZES):
                    table += np.bincount(codes, weight, size).astype(np.int64)
        for name, held in totals.items():
            counts = np.concatenate([*held, [texts[name]]])
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["lang", "place", "n"])

    found = gathered(docs.select("text", "lang").mapInArrow(rows, "lang string, place long, n long").groupBy(
        "lang", "place").agg(F.sum("n").alias("n")))
    names, language = np.unique(found["lang"].astype(str), return_inverse=True)
    table = np.zeros((len(names), sum(_SIZES) + 1), np.float32)
    table[language, found["place"]] = found["n"]
    sequences, contexts, letters, texts = np.split(table, np.cumsum(_SIZES), axis=1)
    letters = (letters + 0.5) / (letters + 0.5).sum(1, keepdims=True)
    return Languages(names.tolist(), texts[:, 0] / max(texts.sum(), 1), sequences, contexts, letters)


def word_likelihoods(model: Languages, words: WordTable) -> np.ndarray:
    """Log-likelihood of each distinct word in each language."""
    out = np.zeros((len(words.first), len(model.names)))
    if not len(words.first):
        return out
    sequence, context, byte = words.codes
    for i in range(len(model.names)):
        each = np.log((model.sequences[i, sequence] + SMOOTHING * model.letters[i, byte]) / (
            model.contexts[i, context] + SMOOTHING))
        out[:, i] = np.add.reduceat(each.astype(float), words.first)
    return out


def estimate_shares(likelihoods: np.ndarray, at: np.ndarray, allowed: np.ndarray,
                    prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages in each text, and its log-likelihood.

    ``likelihoods`` has a row for each word; text i, which has one word at least,
    has rows ``at[i]`` to ``at[i + 1]``.  The prior counts as one word.
    """
    sizes = np.diff(at)
    top = likelihoods.max(1, keepdims=True)
    scaled = np.exp(likelihoods - top)
    prior = allowed * (prior + 1e-9)
    prior = prior / prior.sum(1, keepdims=True)
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        joint = scaled * np.repeat(shares, sizes, axis=0)
        joint /= np.maximum(joint.sum(1, keepdims=True), 1e-300)
        shares = (np.add.reduceat(joint, at[:-1]) + prior) / (sizes[:, None] + 1)
    total = np.log(np.maximum((scaled * np.repeat(shares, sizes, axis=0)).sum(1), 1e-300)) + top[:, 0]
    return shares, np.add.reduceat(total, at[:-1])


def language_sets(model: Languages, likelihoods: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the selected languages in each text, and how sure the largest is (0 to 1).

    Each language costs half the logarithm of the number of words, and one more.
    Where the best single language is within one penalty of the full mixture no
    larger set can win; else the smallest share is dropped while that pays.
    """
    sizes = np.diff(at)
    single = np.add.reduceat(likelihoods, at[:-1]) + np.log(model.shares + 1e-9)
    penalty = 0.5 * np.log(sizes) + 1
    best = single.argmax(1)
    sure = 1 / np.exp(single - single.max(1, keepdims=True)).sum(1)
    shares = np.eye(len(model.names))[best]
    full, reached = estimate_shares(likelihoods, at, np.ones_like(shares), model.shares)
    left = np.flatnonzero(single.max(1) + penalty < reached)
    if not len(left):
        return shares, sure

    rows = np.concatenate([np.arange(at[i], at[i + 1]) for i in left])
    likelihoods, at = likelihoods[rows], np.concatenate(([0], np.cumsum(sizes[left])))
    found, reached, allowed = full[left], reached[left], np.ones((len(left), len(model.names)), bool)
    for _ in range(len(model.names) - 1):
        fewer = allowed.copy()
        fewer[np.arange(len(left)), np.where(allowed, found, np.inf).argmin(1)] = False
        again, then = estimate_shares(likelihoods, at, fewer, model.shares)
        pays = then + penalty[left] >= reached
        if not pays.any():
            break
        allowed[pays], found[pays], reached[pays] = fewer[pays], again[pays], then[pays]
    shares[left] = np.where(allowed, found, 0)
    sure[left] = shares[left].max(1)
    return shares, sure


def identify(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
             lang_column: str = "lang") -> DataFrame:
    """Predict the languages of every text from those of rows not held out.

    ``held_out`` is a condition on ``docs``; a null result counts as false.

    Returns per row the id, ``held_out``, ``lang_pred`` (the language with the
    largest share), ``score`` (0 to 1: how sure it is, or its share in a text of
    several languages) and ``languages``, the selected set with shares, largest
    first.  Texts that are null or without letters are ``und`` with score 0, and
    so are all texts when no row has a language to learn from.  Repeated rows and
    ids stay as they are.
    """
    source = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"),
                         F.coalesce(held_out, F.lit(False)).alias("held_out"))
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(source.where("not held_out and lang is not null")))

    def rows(batches):
        model = shared.value
        for batch in byte_slices(batches):
            words = letter_words(batch.column("text"))
            solid = np.flatnonzero(np.diff(words.at) * batch.column("lettered").to_numpy(zero_copy_only=False)
                                   * bool(model.names))
            names, scores, sets = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows), [[]] * batch.num_rows
            if len(solid):
                own = np.concatenate([words.word[words.at[i]:words.at[i + 1]] for i in solid])
                at = np.concatenate(([0], np.cumsum(np.diff(words.at)[solid])))
                shares, scores[solid] = language_sets(model, word_likelihoods(model, words)[own], at)
                for i, share in zip(solid.tolist(), shares):
                    order = [j for j in np.argsort(-share, kind="stable") if share[j] > 0]
                    names[i] = model.names[order[0]]
                    sets[i] = [{"lang": model.names[j], "share": float(share[j])} for j in order]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(scores),
                 pa.array(sets, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                ["_id", "held_out", "lang_pred", "score", "languages"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kind = source.schema["_id"].dataType.simpleString()
    return source.select("_id", "text", "held_out", lettered.alias("lettered")).mapInArrow(
        rows, f"_id {kind}, held_out boolean, lang_pred string, score double, "
              "languages array<struct<lang: string, share: double>>").withColumnRenamed("_id", id_column)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents; one in four, by checksum of its id, is never learnt from."""
    return identify(spark.read.parquet(table_path(root, "documents")), F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
