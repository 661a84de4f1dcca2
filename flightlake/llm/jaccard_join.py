"""Grouped prefix join: documents whose word-shingle sets are nearly equal.

Two sets whose Jaccard similarity reaches a threshold share one of the first
shingles of each in any fixed order, so only documents with a common prefix
shingle are compared.  The work stays in proportion to the text:

* documents with equal sets become one node, nodes with equal prefixes and set
  size one group, and only groups meet in the join on prefix shingles;
* shingles that many documents share come last in the order, so they rarely
  stand in a prefix;
* each node is first compared with one leader of its group and of each prefix
  shingle, the one with the fewest uncommon shingles: the text that the other
  copies were made from, where there is one.  Only nodes that this leaves in
  different components are then compared with one another, so thousands of near
  copies never form all pairs.

Every pair that could be similar either ends in one component or is compared
exactly, hence no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.llm.once import written
from flightlake.llm.words import gathered, mix, shingles, slices, split_words
from flightlake.operators.components import connected_components
from flightlake.sources.tables import table_path

#: A shingle counts as common when at least this share of the documents has it.
COMMON_SHARE = 2e-4
#: Shingles counted together before the rare ones of them are let go.
COUNT_BLOCK = 4_000_000
_FILTER_BITS = 1 << 26
#: Sketches have at least so many bits, and two or more for each shingle.
_SKETCH_BITS = 2048


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found, at = shingles(split_words(batch.column("text")), size)
    for i in range(batch.num_rows):
        yield np.unique(found[at[i]:at[i + 1]])


def _common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents share, with the power of two of their number.

    There are at most (shingles per document) / ``COMMON_SHARE`` of them,
    however many documents there are.
    """
    def count(batches):
        held, total, docs_seen = [], 0, 0

        def flush():
            values, n = np.unique(np.concatenate(held), return_counts=True)
            often = n >= max(3, COMMON_SHARE * docs_seen)
            return pa.RecordBatch.from_arrays(
                [pa.array(values[often].view(np.int64)), pa.array(n[often].astype(np.int64))],
                ["shingle", "n"])

        for batch in slices(batches):
            for found in _sets(batch, size):
                held.append(found)
                total += len(found)
                docs_seen += 1
                if total >= COUNT_BLOCK:
                    yield flush()
                    held, total, docs_seen = [], 0, 0
        if held:
            yield flush()

    n_docs = docs.count()
    rows = gathered(docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(
        F.sum("n").alias("n")).where(F.col("n") >= COMMON_SHARE * n_docs))
    keys = rows["shingle"].view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.log2(rows["n"][order]).astype(np.int64) + 1


def _set_id(found: np.ndarray) -> tuple[int, int]:
    return (int(found.sum(dtype=np.uint64)) - (1 << 63),
            int(mix(found ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)) - (1 << 63))


def _sketch(found: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles at each place, as many places as a power of two.

    Each shingle that only one of two sets has changes one bit, so sets differ
    in at least as many shingles as their sketches differ in bits.  A wide sketch
    becomes one of half its width when its halves are combined.
    """
    bits = max(_SKETCH_BITS, 1 << (2 * len(found)).bit_length())
    odd = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _describe(docs: DataFrame, size: int, percent: int, common) -> DataFrame:
    """Per document: set size, shingles that are not common, ids of the set and of its prefix, sketch, prefix."""
    def rows(batches):
        shared, level = common.value
        for batch in slices(batches):
            out = []
            for found in _sets(batch, size):
                n = len(found)
                order, own = found, n
                if n and len(shared):
                    at = np.minimum(np.searchsorted(shared, found), len(shared) - 1)
                    rank = np.where(shared[at] == found, level[at], 0)
                    own = int((rank == 0).sum())
                    order = found[np.argsort(rank, kind="stable")] if own < n else found
                keep = order[:n - (percent * n + 99) // 100 + 1] if n else order
                out.append((n, own, *_set_id(found), *_set_id(np.append(keep, np.uint64(n))),
                            _sketch(found), keep.view(np.int64)))
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(1, batch.num_columns)]
                + [pa.array(c, pa.int64()) for c in columns[:6]]
                + [pa.array(c, pa.list_(pa.int64())) for c in columns[6:]],
                [*batch.schema.names[1:], "_n", "_own", "_a", "_b", "_ga", "_gb", "_sketch", "_prefix"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.select("text", *[c for c in docs.columns if c != "text"]).mapInArrow(
        rows, f"{kept}, _n long, _own long, _a long, _b long, _ga long, _gb long, _sketch array<long>, "
              "_prefix array<long>")


def _sets_of(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``node, found``: the shingle sets of the wanted nodes, made again from the texts.

    Only one document of each node is taken, the one with the node's id.  A
    bitmap of fixed size tells each task which documents those may be; the join
    then removes the few others that it lets through.
    """
    bits = gathered(wanted.select(F.expr(f"(_a ^ xxhash64(id)) & {_FILTER_BITS - 1}").alias("bit")).groupBy(
        F.expr("bit div 32").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits")))
    table = np.zeros(_FILTER_BITS // 32, np.uint32)
    table[bits["word"]] = bits["bits"].astype(np.uint32)
    bitmap = docs.sparkSession.sparkContext.broadcast(table)

    def sets(batches):
        passed = set()
        for batch in slices(batches):
            out = []
            for found, key in zip(_sets(batch, size), batch.column("key").to_pylist()):
                a, b = _set_id(found)
                bit = (a ^ key) & (_FILTER_BITS - 1)
                if bitmap.value[bit >> 5] >> np.uint32(bit & 31) & np.uint32(1) and (a, b) not in passed:
                    passed.add((a, b))
                    out.append((a, b, found.view(np.int64)))
            if out:
                a, b, found = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                     pa.array(found, pa.list_(pa.int64()))], ["_a", "_b", "found"])

    made = docs.select("text", F.xxhash64("_id").alias("key")).mapInArrow(
        sets, "_a long, _b long, found array<long>")
    return wanted.select("node", "_a", "_b").join(made, ["_a", "_b"]).dropDuplicates(
        ["_a", "_b"]).select("node", "found")


def _verify(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the node pairs ``a, b`` whose sets are similar enough.

    Pairs whose sketches already differ in too many bits go first, without
    their texts being looked at.
    """
    for end, names in (("a", ("p", "x")), ("b", ("q", "y"))):
        pairs = pairs.join(nodes.select("node", "n", "sketch").toDF(end, *names), end)
    # Sets that are similar enough have sketches of one width, or one of twice the other's.
    narrow = {end: f"if(size({end}) > size({other}), zip_with(slice({end}, 1, size({other})), "
                   f"slice({end}, size({other}) + 1, size({other})), (i, j) -> i ^ j), {end})"
              for end, other in (("x", "y"), ("y", "x"))}
    differ = F.expr(f"aggregate(zip_with({narrow['x']}, {narrow['y']}, (i, j) -> bit_count(i ^ j)), 0, (i, j) -> i + j)")
    pairs = pairs.where(f"100 * least(p, q) >= {percent} * greatest(p, q)")
    pairs = written(pairs.where(differ * (100 + percent) <= (100 - percent) * (F.col("p") + F.col("q"))).select(
        "a", "b"), "similar-sketches")
    left, right = [_sets_of(docs, nodes.join(pairs.select(F.col(end).alias("node")).distinct(), "node"), size)
                   for end in ("a", "b")]
    both = pairs.join(right.toDF("b", "y"), "b").join(left.toDF("a", "x"), "a")
    return both.select("a", "b", F.size("x").alias("p"), F.size("y").alias("q"),
                       F.size(F.array_intersect("x", "y")).alias("s")).where(
        f"100 * s >= {percent} * (p + q - s)").select("a", "b").checkpoint()


def jaccard_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 3, percent: int = 90,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Link documents by shingle-set similarity and name each one's component.

    Words are lower-cased in A-Z.  A document's set holds its distinct runs of
    ``shingle_words`` words, or its whole word sequence when that is shorter.
    Two documents link when ``100 * shared >= percent * union``.

    Returns one row per input row: the id column, ``n_shingles``,
    ``component_id`` (the smallest id reachable by links, its own included),
    ``component`` (a number of the component, which tells components apart even
    where ids repeat) and the ``carry`` columns.  Null and empty texts link with nothing.  Repeated
    ids are separate documents; a null id is never a component's id unless all
    of its ids are null.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("_id"),
                         *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)])
    common = spark.sparkContext.broadcast(_common_shingles(source, shingle_words))
    rows = written(_describe(source, shingle_words, percent, common).withColumn(
        "_row", F.monotonically_increasing_id()), "shingle-prefixes")
    nodes = rows.where("_n > 0").groupBy("_a", "_b").agg(
        F.min("_row").alias("node"), F.min("_id").alias("id"), F.first("_n").alias("n"), F.first("_own").alias("own"),
        F.first("_ga").alias("ga"), F.first("_gb").alias("gb"))
    nodes = written(nodes.join(rows.select(F.col("_row").alias("node"), F.col("_sketch").alias("sketch")), "node"),
                   "shingle-nodes")

    top = F.min(F.struct("own", "node"))
    groups = nodes.groupBy("ga", "gb").agg(top.alias("top"), F.count("*").alias("members")).select(
        "ga", "gb", "members", F.col("top.own").alias("own"), F.col("top.node").alias("leader"))
    inside = nodes.join(groups.where("members > 1").select("ga", "gb", "leader"), ["ga", "gb"]).where(
        "node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b"))
    prefixes = rows.select(F.col("_row").alias("leader"), "_prefix", F.col("_n").alias("n")).join(
        groups.select("leader", "own", "members"), "leader").select(
        "leader", "own", "members", F.posexplode("_prefix").alias("place", "shingle"),
        F.floor(F.log("n") / float(np.log(100 / percent))).alias("scale"))
    shared = prefixes.groupBy("shingle").agg(F.sum("members").alias("k")).where("k > 1").select("shingle")
    postings = written(prefixes.join(shared, "shingle"), "shingle-postings")
    first = postings.groupBy("shingle", "scale").agg(
        F.min(F.struct("own", "leader")).alias("top"), F.count("*").alias("k")).where("k > 1").select(
        "shingle", "scale", F.col("top.leader").alias("top"))
    between = postings.join(first, ["shingle", "scale"]).where("leader != top").select(
        F.col("top").alias("a"), F.col("leader").alias("b"))
    compared = written(inside.union(between).distinct(), "compared-pairs")
    links = _verify(source, nodes, compared, shingle_words, percent)

    # What is left: nodes with a common prefix shingle in different components.
    # The largest component at a shingle is only met by the nodes outside it.
    # The join condition holds further filters: on sizes, on folded sketches, and on
    # how many shingles two sets can share whose first common one is this.  Two nodes
    # meet at that one only: where the common shingle before it is the same, they
    # have met already.
    folds = [F.expr(f"aggregate(filter(sketch, (x, i) -> i % 8 = {k}), 0L, (x, y) -> x ^ y)").alias(f"s{k}")
             for k in range(8)]
    labels = nodes.join(connected_components(links), "node", "left").select(
        "node", "ga", "gb", "n", F.coalesce("component", "node").alias("c"), *folds)
    labels = labels.join(groups.select("ga", "gb", "leader"), ["ga", "gb"]).drop("ga", "gb")
    before = F.lag("shingle").over(Window.partitionBy("leader").orderBy("place")).alias("before")
    met = written(postings.select("shingle", "place", "leader", before).join(labels, "leader").drop("leader"),
                  "shingle-members")
    mixed = met.groupBy("shingle", "c").count().groupBy("shingle").agg(
        F.max_by("c", F.struct("count", "c")).alias("main"), F.count("*").alias("k")).where("k > 1").drop("k")
    met = met.join(mixed, "shingle")
    other = met.drop("main").toDF("shingle", *[f"{x}2" for x in met.columns[1:-1]])
    differ = " + ".join(f"bit_count(s{k} ^ s{k}2)" for k in range(8))
    left = met.where("c != main").join(other, "shingle").where(
        f"c != c2 and (c2 = main or c < c2) and not coalesce(before = before2, false) and 100 * least(n, n2) >= {percent} * greatest(n, n2) "
        f"and {100 + percent} * least(n - place, n2 - place2) >= {percent} * (n + n2) "
        f"and ({differ}) * {100 + percent} <= {100 - percent} * (n + n2)").select(
        F.least("node", "node2").alias("a"), F.greatest("node", "node2").alias("b")).distinct()
    links = links.union(_verify(source, nodes, left, shingle_words, percent))

    found = nodes.join(connected_components(links), "node", "left").select(
        "_a", "_b", "id", F.coalesce("component", "node").alias("component"))
    lowest = found.groupBy("component").agg(F.min("id").alias("component_id"))
    answer = found.join(lowest, "component").select("_a", "_b", "component_id", "component")
    linked = rows.where("_n > 0").join(answer, ["_a", "_b"])
    return linked.select("_id", "_n", "component_id", "component", *[f"_c{i}" for i in range(len(carry))]).union(
        rows.where("_n = 0").select("_id", "_n", "_id", "_row", *[f"_c{i}" for i in range(len(carry))])).toDF(
        id_column, "n_shingles", "component_id", "component", *carry)


def one_per_component(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns kept, with one row of each component of near copies.

    Copies link as in ``jaccard_components``, here by five-word runs of which 80%
    are shared.  The row with the smallest id stays.  Texts without words link with nothing,
    so each of their rows stays unless the whole row repeats.
    """
    taken = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name
    keys = {f"{taken}{i}": F.xxhash64(F.lit(i), *docs.columns) for i in (1, 2)}
    keyed = docs.withColumns(keys)
    found = jaccard_components(keyed, id_column, text_column, shingle_words, percent, carry=tuple(keys))
    kept = found.groupBy("component").agg(F.min(F.struct(F.col(id_column).isNull().alias("none"), id_column, *keys)).alias(
        "row")).select(*[f"row.{k}" for k in keys])
    return keyed.join(kept, list(keys), "left_semi").dropDuplicates(list(keys)).drop(*keys)


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Component of near copies for every document of the corpus."""
    return jaccard_components(spark.read.parquet(table_path(root, "documents")))
