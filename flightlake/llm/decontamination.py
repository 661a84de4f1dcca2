"""Benchmark passages in training documents, found by SimHash fingerprints.

A window of as many words as a benchmark item has slides over every document.
The fingerprint of a window has one bit for each of 64 hash bits: whether most
of its words have that bit.  Similar windows differ in few bits.  Fingerprints
are looked up by four blocks of 16 bits; any fingerprint within the radius
agrees with the item's up to two bits in at least one block, so none is missed.
The weighted five-word shingles of the passage then decide.

Case and punctuation do not count.  Items are the query set: they are broadcast in blocks of bounded size, and
documents are read where they lie, without a shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.words import LETTERS, HashTable, Words, hash_spans, shingles, slices, split_words
from flightlake.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bits in which fingerprints may differ: four blocks, up to two bits off in one of them.
RADIUS = 11
#: Windows start at every second word; items are known at two neighbouring offsets.
STEP = 2
ITEMS_PER_BLOCK = 5000
_CHUNK = 4096


class Probe(NamedTuple):
    """Item fingerprints of one window length, with lookup tables by 16-bit block."""

    size: int
    prints: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    tables: np.ndarray


class Items(NamedTuple):
    ids: list
    words: list[np.ndarray]
    shingles: list[Counter]
    weights: dict[int, float]
    rare: float
    known: HashTable
    probes: list[Probe]


def plain_words(texts: pa.Array) -> Words:
    """Words by their letters and digits alone; those without any are left out."""
    words = split_words(texts)
    kept = np.flatnonzero(LETTERS[words.data])
    starts, ends = np.searchsorted(kept, words.starts), np.searchsorted(kept, words.ends)
    solid = ends > starts
    offsets = np.concatenate(([0], np.cumsum(solid)))[words.offsets]
    return words._replace(offsets=offsets, starts=words.starts[solid], ends=words.ends[solid],
                          hashes=hash_spans(words.data[kept], starts[solid], ends[solid]))


def window_prints(hashes: np.ndarray, sizes: list[int], step: int = 1):
    """For each size, its fingerprints of all windows of ``hashes`` that start at a multiple of ``step``."""
    kind = np.uint8 if max(sizes, default=0) < 256 else np.uint32
    sums = np.zeros((len(hashes) + 1, 64), kind)
    np.cumsum(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1), axis=0, dtype=kind, out=sums[1:])
    for size in sizes:
        if size > len(hashes):
            yield np.zeros(0, np.uint64)
            continue
        ones = sums[size::step] - sums[:len(sums) - size:step]
        yield np.packbits(ones > size // 2, axis=1).view(np.uint64).ravel()


def _lengths(longest: int) -> list[int]:
    out = [1]
    while out[-1] < longest:
        out.append(max(out[-1] + 1, int(out[-1] * 1.2)))
    return out


def prepare_items(ids: list, texts: pa.Array) -> Items:
    """Fingerprints, shingles and shingle weights of the benchmark items.

    A shingle's weight falls with the number of items that have it.  Items
    without words are left out.
    """
    split = plain_words(texts)
    found, at = shingles(split, SHINGLE_WORDS)
    words = [split.hashes[a:b] for a, b in zip(split.offsets, split.offsets[1:])]
    counts = [Counter(found[a:b].tolist()) for a, b in zip(at, at[1:])]
    shared = Counter(s for c in counts for s in c)
    by_size = defaultdict(list)
    lengths = np.array(_lengths(max(map(len, words), default=1)))
    for i, own in enumerate(words):
        if len(own):
            size = int(lengths[np.searchsorted(lengths, max(1, int(len(own) * 0.85)), side="right") - 1])
            room = len(own) - size
            for offset in sorted({min(o, room) for o in range(STEP)} | {max(room - o, 0) for o in range(STEP)}):
                by_size[size].append((next(window_prints(own[offset:offset + size], [size]))[0], i, offset))
    near = [0] + [sum(1 << b for b in bits) for k in (1, 2) for bits in combinations(range(16), k)]
    probes = []
    for size, rows in sorted(by_size.items()):
        prints = np.array([r[0] for r in rows], np.uint64)
        tables = np.zeros((4, 1 << 16), bool)
        for table, block in zip(tables, prints.view(np.uint16).reshape(-1, 4).T):
            table[(block[:, None] ^ np.array(near, np.uint16)).ravel()] = True
        probes.append(Probe(size, prints, np.array([r[1] for r in rows]), np.array([r[2] for r in rows]), tables))
    weights = {s: float(np.log1p(len(words) / n)) for s, n in shared.items()}
    return Items(ids, words, counts, weights, float(np.log1p(len(words))),
                 HashTable(np.unique(found)), probes)


def _similarity(items: Items, item: int, passage: Counter) -> float:
    """Weighted Jaccard similarity of an item's shingles and a passage's."""
    own, both, either = items.shingles[item], 0.0, 0.0
    for s in own.keys() | passage.keys():
        weight = items.weights.get(s, items.rare)
        both += weight * min(own[s], passage[s])
        either += weight * max(own[s], passage[s])
    return both / either


def passages(words: Words, items: Items) -> list[dict[int, tuple[float, int]]]:
    """For each text, the items found in it with their similarity and first word."""
    out: list[dict[int, tuple[float, int]]] = [{} for _ in range(len(words.offsets) - 1)]
    hashes, at = words.hashes, words.offsets
    if not len(hashes) or not items.probes:
        return out
    pieces, piece_at = shingles(words, SHINGLE_WORDS)
    hits = np.concatenate(([0], np.cumsum(items.known.find(pieces) >= 0)))
    text_of = np.repeat(np.arange(len(out)), np.diff(at))
    # The same count by word: each text has fewer shingles than words.
    common = hits[np.minimum(np.arange(len(hashes) + 1) + np.append(piece_at[:-1] - at[:-1], 0)[np.append(text_of, -1)],
                             np.append(piece_at[1:], piece_at[-1])[np.append(text_of, -1)])]
    longest = items.probes[-1].size
    for start in range(0, len(hashes), _CHUNK):
        part = hashes[start:start + _CHUNK + longest]
        for probe, prints in zip(items.probes, window_prints(part, [p.size for p in items.probes], STEP)):
            prints = prints[:_CHUNK // STEP]
            blocks = prints.view(np.uint16).reshape(-1, 4)
            near = np.flatnonzero(probe.tables[0][blocks[:, 0]] | probe.tables[1][blocks[:, 1]]
                                  | probe.tables[2][blocks[:, 2]] | probe.tables[3][blocks[:, 3]])
            place = start + near * STEP
            last = place + probe.size - 1
            inside = text_of[place] == text_of[last]
            near, place, last = near[inside], place[inside], last[inside]
            # Only windows with a shingle of some item can pass the comparison below.
            kept = common[np.maximum(last - SHINGLE_WORDS + 2, place + 1)] > common[place]
            near, place = near[kept], place[kept]
            if not len(near):
                continue
            close = np.bitwise_count(prints[near][:, None] ^ probe.prints) <= RADIUS
            row, k = np.nonzero(close)
            found = np.stack([text_of[place[row]], probe.item[k], place[row] - probe.offset[k]], 1)
            for text, item, first in np.unique(found, axis=0).tolist():
                if out[text].get(item, (0.0, 0))[0] < 1:
                    _verify(items, item, first, text, at, pieces, piece_at, hits, out)
    return out


def _verify(items: Items, item: int, first: int, text: int, at: np.ndarray, pieces: np.ndarray,
            piece_at: np.ndarray, hits: np.ndarray, out: list) -> None:
    """Keep the best passage of the item's length that starts within a word or two of ``first``."""
    begin, low, high = int(at[text]), int(piece_at[text]), int(piece_at[text + 1])
    runs = max(len(items.words[item]) - SHINGLE_WORDS + 1, 1)
    a = low + max(first - begin, 0)
    if hits[min(a + runs + 2, high)] == hits[max(min(a, high) - 2, low)]:
        return  # not one shingle of any item here
    for shift in (0, -1, 1, -2, 2):
        a, b = max(low + first - begin + shift, low), min(low + first - begin + shift + runs, high)
        if a < b:
            same = _similarity(items, item, Counter(pieces[a:b].tolist()))
            if same >= SIMILARITY and same > out[text].get(item, (0.0, 0))[0]:
                out[text][item] = (same, a - low)
                if same == 1:
                    break


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> list:
    """The prepared items, broadcast in blocks of at most about ``ITEMS_PER_BLOCK``."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(id_column).alias("id"), F.lower(text_column).alias("text")).where("text is not null")
    blocks = -(-items.count() // ITEMS_PER_BLOCK)
    out = []
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toArrow()
        out.append(spark.sparkContext.broadcast(prepare_items(
            rows["id"].to_pylist(), pa.concat_arrays(rows["text"].cast(pa.large_string()).chunks)
            if len(rows) else pa.array([], pa.large_string()))))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id") -> DataFrame:
    """Benchmark items found in documents: one row per document row and item.

    Returns the id, the item's id, ``similarity`` (weighted Jaccard similarity
    of the five-word shingles, 0.8 or more) and ``first_word``, where in the
    text the passage starts, counting words with a letter or digit.  Documents without a passage have no row, so null
    and empty texts and empty tables give none.
    """
    source = docs.select(F.col(id_column).alias("_id"), F.lower(text_column).alias("text"))
    kinds = source.schema["_id"].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()
    schema = f"_id {kinds[0]}, item {kinds[1]}, similarity double, first_word long"

    def search(shared):
        def rows(batches):
            for batch in slices(batches, rows=200):
                found = [(i, shared.value.ids[item], *hit) for i, text in enumerate(
                    passages(plain_words(batch.column("text")), shared.value)) for item, hit in sorted(text.items())]
                if found:
                    where, item, same, first = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("_id").take(pa.array(where)), pa.array(item), pa.array(same), pa.array(first)],
                        ["_id", "item", "similarity", "first_word"])
        return source.mapInArrow(rows, schema)

    parts = [search(shared) for shared in _blocks(benchmark, item_column, "text")]
    found = reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], schema)
    return found.toDF(id_column, item_column, "similarity", "first_word")


def without_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                     item_column: str = "item_id") -> DataFrame:
    """The documents, all columns kept, in which no benchmark item is found."""
    def keep(shared):
        def rows(batches):
            for batch in slices(batches, rows=200):
                found = passages(plain_words(batch.column(batch.num_columns - 1)), shared.value)
                yield batch.filter(pa.array([not x for x in found], pa.bool_())).select(batch.schema.names[:-1])
        return rows

    for shared in _blocks(benchmark, item_column, "text"):
        docs = docs.select("*", F.lower(text_column).alias("_plain")).mapInArrow(keep(shared), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold a passage of the benchmark, with the items found."""
    return find_passages(*[spark.read.parquet(table_path(root, t)) for t in ("documents", "benchmark")])
