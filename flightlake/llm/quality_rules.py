"""Quality rules with host-level verdicts, in DataFrame functions only.

A document fails outright when it is very short or mostly repetition.  Other
rule failures may be false alarms, so they count by how common failures are on
the document's host: the failure rates of all hosts give a beta prior, each
host's own rate is drawn towards it, and the verdict goes back to the host's
documents.  A document that breaks no rule is kept wherever it comes from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.once import compute_once, written
from flightlake.sources.tables import table_path

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
#: Symbols per hundred words, and repeated lines per hundred lines, that look like markup debris.
MAX_SYMBOL_PERCENT = 10
MAX_REPEATED_LINE_PERCENT = 30
#: Fewer repeated lines than this are common in short good texts.
MIN_REPEATED_LINES = 3
#: Estimated share of failing documents from which a host's failures are believed.
MAX_HOST_RATE = 0.05

SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\x0b\x0c\r"


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more, from the hashes by position."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(s: Column) -> Column:
        twice = F.zip_with(s, F.slice(s, 2, F.greatest(F.size(s), F.lit(1))),
                           lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
        return F.array_sort(F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull()))))

    # A one-element transform evaluates the sorted windows once for both uses.
    found = F.flatten(F.transform(F.array(ordered), starts))
    first = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW_WORDS).alias("last"))
    covered = F.aggregate(found, first, lambda seen, i: F.struct(
        (seen.total + F.least(F.lit(WINDOW_WORDS), i - seen.last)).alias("total"), i.alias("last")),
        lambda seen: seen.total)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(0).cast("long")


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines`` to each document.

    Null and empty texts measure 0 throughout.  Window hashes have 64 bits.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    split = compute_once(docs, _hashes=F.transform(words, lambda w: F.xxhash64(w)), _lines=lines)
    windows = F.slice(F.transform("_hashes", lambda _, i: F.xxhash64(F.slice("_hashes", i + 1, WINDOW_WORDS))),
                      1, F.greatest(F.size("_hashes") - (WINDOW_WORDS - 1), F.lit(0)))
    ready = compute_once(split, _windows=windows)
    return compute_once(
        ready, n_words=F.size("_hashes").cast("long"),
        word_chars=F.length(F.translate(text, _SPACE, "")).cast("long"),
        n_symbols=(F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        n_repeat_words=_repeated_words(F.col("_windows")), n_lines=F.size("_lines").cast("long")).drop(
        "_hashes", "_lines", "_windows")


def with_failures(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` (always rejected) and ``suspect`` (rejected on hosts with many failures)."""
    return measured.withColumns({
        "base_failed": F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"),
        "suspect": F.expr(f"100 * n_symbols > {MAX_SYMBOL_PERCENT} * n_words or "
                          f"n_dup_lines >= {MIN_REPEATED_LINES} and 100 * n_dup_lines > {MAX_REPEATED_LINE_PERCENT} * n_lines")})


def host_rates(judged: DataFrame, host_column: str = "source") -> DataFrame:
    """``host, n_docs, failures, failure_rate`` with rates shrunk by an empirical beta prior.

    The prior has the mean failure rate of all documents and the spread between
    hosts that sampling alone does not explain.  A null host is a host too.
    """
    hosts = judged.groupBy(F.col(host_column).alias("host")).agg(
        F.count("*").alias("n_docs"), F.count_if(F.expr("base_failed or suspect")).alias("failures"))
    total = hosts.agg(F.sum("n_docs").alias("n"), F.sum("failures").alias("k"), F.count("*").alias("hosts"),
                      F.sum(F.col("failures") * F.col("failures") / F.col("n_docs")).alias("squares")).first()
    if not total.n:
        return hosts.withColumn("failure_rate", F.lit(0.0))
    mean = total.k / total.n
    even = mean * (1 - mean)
    spread = max(total.squares / total.n - mean * mean - even * total.hosts / total.n, even / 1000)
    weight = max(even / spread - 1, 1.0) if even else 1.0
    return hosts.withColumn("failure_rate", (F.col("failures") + mean * weight) / (F.col("n_docs") + weight))


def judge(judged: DataFrame, hosts: DataFrame, host_column: str = "source") -> DataFrame:
    """Join host rates back and add ``failure_rate`` and ``kept``."""
    rates = hosts.select(F.col("host").alias("_host"), "failure_rate")
    return judged.join(rates, F.col(host_column).eqNullSafe(F.col("_host")), "left").drop("_host").withColumn(
        "kept", F.expr(f"not base_failed and not (suspect and failure_rate > {MAX_HOST_RATE})"))


def keep_good(docs: DataFrame, host_column: str = "source", text_column: str = "text") -> DataFrame:
    """The documents, with their own columns only, that the rules and their hosts let pass.

    The host table is written first, so its size decides how it is joined.
    """
    own = docs.select(F.struct("*").alias("_doc"), F.col(text_column).alias("_text"), F.col(host_column).alias("_source"))
    hosts = written(host_rates(with_failures(measure(own.select("_text", "_source"), "_text")).select(
        "_source", "base_failed", "suspect"), "_source"), "host-rates")
    return judge(with_failures(measure(own, "_text")), hosts, "_source").where("kept").select("_doc.*")


def rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Rule measurements and verdict for every document of the corpus."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "source", "text")
    judged = written(with_failures(measure(docs)).drop("text"), "rule-measurements")
    hosts = written(host_rates(judged), "host-rates")
    return judge(judged, hosts).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                       "n_repeat_words", "base_failed", "kept", "suspect", "failure_rate")
