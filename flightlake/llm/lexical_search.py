"""Ranked lexical search with hashed max-sketches.

A term adds to a document's score its weight times its impact, which rises with
the term's count and falls with the document's length.  Each document's impacts
are folded into a sketch of fixed width that keeps the largest impact at each
hashed place.  One product of sketches and item weights then bounds the scores
of a whole batch of documents for all items at once, from above.  Documents are
scored exactly in order of falling bound until no bound left reaches the lowest
of the best scores so far.  Every document is bounded or scored, so results are
exact; only each task's best rows per item leave it.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.llm.once import written
from flightlake.llm.words import FOLDED, LETTERS, HashTable, byte_slices, gathered, hash_spans, text_bytes
from flightlake.sources.tables import table_path

#: Places of a sketch, as a power of two.
SKETCH_BITS = 14
#: Items that are looked up in one pass over the documents.
ITEMS_AT_ONCE = 1000


class Corpus(NamedTuple):
    """Documents with a term, and all their terms with repeats."""

    documents: int
    terms: int


class Items(NamedTuple):
    """Items of one pass: ``terms[at[i]:at[i + 1]]`` are the places of item
    ``ids[i]``'s terms among the sorted distinct ``keys``."""

    ids: pa.Array
    keys: np.ndarray
    terms: np.ndarray
    at: np.ndarray


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of letters and digits, A-Z lower-cased, with offsets per
    text.  Characters beyond ASCII count as letters."""
    data, at = text_bytes(texts)
    letter = np.concatenate(([False], LETTERS[data], [False]))
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(letter[1:-1] & (~letter[:-2] | edge[:-1]))
    ends = np.flatnonzero(letter[1:-1] & (~letter[2:] | edge[1:])) + 1
    return hash_spans(data, starts, ends, FOLDED), np.searchsorted(starts, at)


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct terms of each text and their counts, with offsets per text,
    and the number of terms of each text."""
    hashes, at = split_terms(texts)
    found = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(at, at[1:])]
    sizes = np.array([len(x) for x, _ in found], np.int64)
    empty = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    terms, counts = [np.concatenate(x) for x in zip(empty, *found)]
    return terms, counts, np.concatenate(([0], np.cumsum(sizes))), np.diff(at)


def _item_terms(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Distinct ``item, term`` pairs."""
    def rows(batches):
        for batch in byte_slices(batches):
            terms, _, at, _ = term_counts(batch.column("text"))
            owner = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(at)))
            yield pa.RecordBatch.from_arrays([batch.column("item").take(owner), pa.array(terms.view(np.int64))], ["item", "term"])

    source = items.select(F.col(id_column).alias("item"), F.col(text_column).alias("text"))
    return source.mapInArrow(rows, f"item {source.schema['item'].dataType.simpleString()}, term long").distinct()


def _gather_items(pairs: DataFrame) -> Items:
    table = pairs.toArrow().combine_chunks()
    coded = table["item"].combine_chunks().dictionary_encode(null_encoding="encode")
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    number = coded.indices.to_numpy()
    order = np.argsort(number, kind="stable")
    keys, terms = np.unique(table["term"].to_numpy()[order].view(np.uint64), return_inverse=True)
    return Items(coded.dictionary, keys, terms, np.searchsorted(number[order], np.arange(len(coded.dictionary) + 1)))


def _count(docs: DataFrame, keys: np.ndarray) -> tuple[Corpus, np.ndarray]:
    """Size of the corpus, and the number of documents that hold each of ``keys``."""
    def rows(batches):
        table, held, documents, total = HashTable(keys), np.zeros(len(keys), np.int64), 0, 0
        for batch in byte_slices(batches):
            terms, _, _, sizes = term_counts(batch.column("text"))
            place = table.find(terms)
            held += np.bincount(place[place >= 0], minlength=len(keys))
            documents += int((sizes > 0).sum())
            total += int(sizes.sum())
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((seen, [-1, -2]))), pa.array(np.concatenate((held[seen], [documents, total])))],
            ["place", "n"])

    found = gathered(docs.select("text").mapInArrow(rows, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")))
    numbers = dict(zip(found["place"].tolist(), found["n"].tolist()))
    return Corpus(numbers.get(-1, 0), numbers.get(-2, 0)), np.array([numbers.get(i, 0) for i in range(len(keys))], np.int64)


def term_weights(corpus: Corpus, held: np.ndarray) -> np.ndarray:
    """Weights that fall with the number of documents holding a term."""
    return np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * int(n) + 1))) for n in held], np.int64)


def impacts(corpus: Corpus, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Saturating impacts of term counts in documents of ``sizes`` terms."""
    length = 10 + 90 * sizes * corpus.documents // max(corpus.terms, 1)
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


class Best:
    """The best ``k`` (score, id) of each item so far; equal scores by rising id."""

    def __init__(self, items: int, k: int):
        self.rows: list[list[tuple]] = [[] for _ in range(items)]
        self.least = np.ones(items, np.int64)
        self.k = k

    def add(self, item: int, score: int, key: tuple, row: int) -> None:
        if score < self.least[item]:
            return
        rows = self.rows[item]
        rows.append((-score, key, row))
        rows.sort()
        if len(rows) >= self.k:
            del rows[self.k:]
            self.least[item] = -rows[-1][0]


def _search(docs: DataFrame, items: Items, corpus: Corpus, weights: np.ndarray, k: int,
            item_type: str) -> DataFrame:
    """``item, doc, score``: for each item the best rows of every task."""
    shift = np.uint64(64 - SKETCH_BITS)
    places = np.unique(items.keys >> shift)
    column = np.full(1 << SKETCH_BITS, -1)
    column[places] = np.arange(len(places))
    # What an item adds up at each place of a sketch that any item looks at.
    lookups = np.zeros((len(places), len(items.at) - 1))
    owner = np.repeat(np.arange(len(items.at) - 1), np.diff(items.at))
    np.add.at(lookups, (column[items.keys[items.terms] >> shift], owner), weights[items.terms])
    shared = docs.sparkSession.sparkContext.broadcast((items, column, lookups, weights))

    def rows(batches):
        items, column, lookups, weights = shared.value
        best = Best(len(items.at) - 1, k)
        for batch in byte_slices(batches):
            ids = batch.column("doc").to_pylist()
            terms, counts, at, sizes = term_counts(batch.column("text"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(at))
            impact = impacts(corpus, counts, sizes[row])
            # Terms are sorted, so those at one place of a document's sketch adjoin.
            place = column[terms >> shift]
            used = np.flatnonzero(place >= 0)
            cell = row[used] * lookups.shape[0] + place[used]
            first = np.flatnonzero(np.diff(cell, prepend=-1))
            sketches = np.zeros((batch.num_rows, lookups.shape[0]))
            if len(first):
                sketches.ravel()[cell[first]] = np.maximum.reduceat(impact[used], first)
            bounds = sketches @ lookups * (1 + 1e-9)
            for item in np.flatnonzero((bounds >= best.least).any(0)):
                wanted = items.terms[items.at[item]:items.at[item + 1]]
                keys = items.keys[wanted]
                bound = bounds[:, item]
                for doc in np.argsort(-bound, kind="stable"):
                    if bound[doc] < best.least[item]:
                        break
                    own = terms[at[doc]:at[doc + 1]]
                    found = np.minimum(np.searchsorted(own, keys), len(own) - 1)
                    held = own[found] == keys
                    score = int((weights[wanted[held]] * impact[at[doc] + found[held]]).sum())
                    best.add(int(item), score, (ids[doc] is None, ids[doc]), ids[doc])
            kind = batch.column("doc").type
        found = [(i, -score, doc) for i, kept in enumerate(best.rows) for score, _, doc in kept]
        if found:
            number, score, doc = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [items.ids.take(pa.array(number)), pa.array(doc, kind), pa.array(score, pa.int64())], ["item", "doc", "score"])

    return docs.select("doc", "text").mapInArrow(
        rows, f"item {item_type}, doc {docs.schema['doc'].dataType.simpleString()}, score long")


def _top(found: DataFrame, k: int) -> DataFrame:
    """Rank each item's rows; first within 64 shares of them, so that the number of tasks does not matter."""
    order = [F.desc("score"), F.asc_nulls_last("doc")]
    share = Window.partitionBy("item", F.pmod(F.xxhash64("doc"), F.lit(64))).orderBy(*order)
    whole = Window.partitionBy("item").orderBy(*order)
    few = found.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= k)
    return few.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item, by whole texts.

    Returns the item's id, ``rank`` (from 1), the document's id (a number or a
    text) and ``score``.  Equal scores are ranked by rising document id, a
    null id last.  Documents that share no weighted term with an item are not
    listed for it, so items may have fewer rows or none: null and empty texts,
    on either side, never match.  Rows with the same item id are one item with
    the terms of all of them.  Repeated document rows are ranked separately.
    Terms are compared by 64-bit hashes.
    """
    source = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    pairs = written(_item_terms(items, item_column, item_text_column), "item-terms")
    passes = max(1, -(-pairs.select("item").distinct().count() // ITEMS_AT_ONCE))
    found = []
    for turn in range(passes):
        block = _gather_items(pairs.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == turn))
        corpus, held = _count(source, block.keys)
        found.append(_top(_search(source, block, corpus, term_weights(corpus, held), k,
                                  pairs.schema["item"].dataType.simpleString()), k))
    return reduce(DataFrame.union, found).select(
        F.col("item").alias(item_column), "rank", F.col("doc").alias(id_column), "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    return search(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
