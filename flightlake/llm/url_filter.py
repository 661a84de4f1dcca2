"""URL rules in a Bloom filter cascade, in DataFrame functions only.

A rule names a host with all its subdomains and the beginning of a path.  The
keys by which a URL could match (each suffix of its host with each beginning
of its path) are looked up in a cascade of Bloom filters.  The first filter
holds the listed keys, the second the corpus keys that the first lets through
by mistake, the third the listed keys that the second holds by mistake, and so
on until no mistake is left.  As the cascade is built over every key of the
corpus, its answers for the corpus are exact, and no URL takes part in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.once import written
from flightlake.sources.tables import table_path

#: Rules of the corpus crawl: host and path beginning, with the verdict.
CRAWL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class BloomLevel:
    """One Bloom filter with ``hashes`` bits set per key, held as a single binary value.

    Each byte holds seven bits, so it is also a character whose code SQL can read.
    """

    def __init__(self, keys: DataFrame, count: int, hashes: int, seed: int):
        self.size = max(63, ceil(count * hashes / log(2)))
        self.hashes, self.seed = hashes, seed
        bits = keys.select(F.explode(self._places(F.col("key"))).alias("bit"))
        words = bits.groupBy(F.expr("bit div 63").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit % 63 as int))")).alias("bits"))
        table = bytearray(9 * (self.size // 63 + 1))
        for word, value in words.toLocalIterator():
            table[9 * word:9 * word + 9] = [value >> k & 127 for k in range(0, 63, 7)]
        self.table = F.lit(bytes(table))

    def _places(self, key: Column) -> Column:
        return F.array(*[F.pmod(F.xxhash64(key, F.lit(self.seed + k)), F.lit(self.size)) for k in range(self.hashes)])

    def holds(self, key: Column) -> Column:
        def is_set(place: Column) -> Column:
            byte = F.substring(self.table, F.floor(place / 7).cast("int") + 1, F.lit(1))
            return F.getbit(F.ascii(byte.cast("string")), (place % 7).cast("int")) == 1
        return F.forall(self._places(key), is_set)


def bloom_cascade(listed: DataFrame, corpus: DataFrame) -> Callable[[Column], Column]:
    """Exact membership in ``listed`` for every key of ``corpus``; both have one column ``key``.

    The filters together take about ``1.44 * log2(corpus / listed) + 3`` bits
    per listed key, so their size follows the list and hardly the corpus.
    """
    listed = listed.where("key is not null").distinct()
    count = listed.count()
    if not count:
        return lambda key: F.lit(False)
    universe = corpus.agg(F.approx_count_distinct("key")).first()[0]
    hashes = max(1, ceil(log2(max(universe / count, 1)) + 0.5))
    levels = [BloomLevel(listed, count, hashes, 0)]
    # Corpus keys that pass though not listed: a flag instead of a join tells them apart.
    passed = corpus.where(levels[0].holds(F.col("key"))).select("key", F.lit(False).alias("own"))
    mistakes = passed.union(listed.select("key", F.lit(True))).groupBy("key").agg(
        F.max("own").alias("own")).where("not own").select("key")
    inside, outside = listed, written(mistakes, "bloom-mistakes")
    while count := outside.count():
        level = BloomLevel(outside, count, 1, 1000 * len(levels))
        levels.append(level)
        inside, outside = outside, inside.where(level.holds(F.col("key")))

    def member(key: Column) -> Column:
        answer = F.lit(False)
        for level in reversed(levels):
            answer = level.holds(key) & ~answer
        return answer

    return member


def with_parts(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without ``://``."""
    rest = F.when(F.instr(url_column, "://") > 0, F.expr(f"substring(`{url_column}`, instr(`{url_column}`, '://') + 3)"))
    rest = F.coalesce(rest, F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def _rule_keys(host: Column, path: Column, lengths: Iterable[int]) -> Column:
    """Every rule that could fit, the longest first, and of equally long ones that with the longer host."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(labels, lambda _, i: F.concat_ws(".", F.slice(labels, i + 1, F.size(labels))))
    keys = F.flatten(F.array(*[F.when(F.length(path) >= n, F.transform(suffixes, lambda s: F.struct(
        (-F.length(s) - n).alias("order"), (-F.length(s)).alias("host"),
        F.concat(s, F.substring(path, 1, n)).alias("key")))).otherwise(F.array()) for n in lengths]))
    return F.when(host != "", F.transform(F.array_sort(keys), lambda k: k.key)).otherwise(F.array())


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to each page.

    ``rules`` has ``rule`` (host followed by the beginning of a path, as
    ``example.org/en/``) and ``verdict`` (``allow`` or ``block``).  The longest
    rule that fits decides.  A URL without a fitting rule is allowed and has a
    null ``rule``; that includes null and malformed URLs.
    """
    rules = rules.where("rule is not null")
    lengths = [r.n for r in rules.select(F.expr("length(rule) - instr(rule || '/', '/') + 1").alias("n")).distinct()
               .orderBy("n").collect()]
    split = with_parts(pages, url_column)
    keys = split.select("host", "path").distinct().select(
        F.explode(_rule_keys(F.col("host"), F.col("path"), lengths)).alias("key"))
    blocked, allowed = [bloom_cascade(rules.where(F.col("verdict") == v).select(F.col("rule").alias("key")), keys)
                        for v in ("block", "allow")]
    candidates = _rule_keys(F.col("host"), F.col("path"), lengths)
    found = split.withColumn("rule", F.get(F.filter(candidates, lambda k: blocked(k) | allowed(k)), F.lit(0)))
    return found.withColumn("verdict", F.when(F.col("rule").isNotNull() & blocked(F.col("rule")), "block").otherwise(
        "allow"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the crawl rules for every page."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    rules = spark.createDataFrame(list(CRAWL_RULES.items()), "rule string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
