"""Licence notices in documents, passage by passage, in DataFrame functions only.

A multinomial logistic regression on sparse word n-grams tells licence families
and ordinary text apart.  It learns from public notices, alone and inside
ordinary passages, and from a bounded sample of the corpus's own passages.
How sure it must be is set on passages that it has not seen.  It names the
families that a passage may belong to, and one of them only stands when the
passage also holds most of one of that family's notices; other licence text is
``unknown``.

Notices stand on lines of their own, wrapped over several lines, or in the middle
of very long ones.  So passages are windows of words that pay no heed to line
breaks; with four sizes, each half overlapping the next, every notice fills
a fair part of some window.

Every passage of every text is judged.  Most get no further than a bound on how
likely the classifier could hold them to be licence text; those that reach the
threshold by it, or share words in a row with a notice, get their probabilities.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.llm.licence_templates import NOTICES
from flightlake.llm.once import compute_once, written
from flightlake.sources.tables import table_path

ORDINARY = "none"
FEATURES = 1 << 15
#: Words of a passage; the next one of its size begins half as many further on.
#: Half the largest size holds the longest notice.
SIZES = (12, 24, 48, 96)
#: About twice so many texts give the passages that stand for ordinary text.
SAMPLE_TEXTS = 500
#: Passages taken from them, the lowest by hash; half of them are learnt from, the
#: other half sets the threshold.
SAMPLE_PASSAGES = 6000
#: Longest passage of the sample in characters, as some scripts have no spaces.
SAMPLE_LENGTH = 2000
#: Share of ordinary passages that may pass for licence text.
FALSE_ALARMS = 0.0005
#: Probability from which on a family's notices are compared with a passage.
POSSIBLE = 0.001
#: Share of a notice's three-word runs that a passage must hold.
CONFIRMED = 0.8
#: Passages with any of these never stand for ordinary text; no text holds that much of a notice without one.
CLUES = ("licen[cs]e|redistribut|permitted|hereby granted|obtaining a copy|general public|public domain|apache|bsd|mozilla"
         "|creative commons|cc by|cc0|unencumbered")
#: The same where line breaks or punctuation part the words of a clue.
_CLUES = CLUES.replace(" ", r"\W+")
_BETWEEN_WORDS = r"""[ .,;:!?()\[\]{}"'*#$%&|<>=_/\-\t\r\n]+"""


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _BETWEEN_WORDS), lambda w: w != "")


def _runs(words: str, size: int) -> Column:
    """Runs of two or three words as texts; fewer words give one run of them all."""
    parts = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(1))),
                        lambda _, i: F.concat_ws(" ", F.slice(words, i + 1, size)))
    return F.when(F.size(words) > 0, parts).otherwise(F.array())


def _with_hashes(texts: DataFrame) -> DataFrame:
    """Add the hashes of the ``words`` as ``one``, and of each two and three in a row as ``two`` and ``three``."""
    one = compute_once(texts, one=F.transform("words", lambda w: F.hash(w)))
    return compute_once(
        one, two=F.transform(F.slice("one", 2, F.size("one")), lambda x, i: F.hash(F.get("one", i), x)),
        three=F.transform(F.slice("one", 3, F.size("one")), lambda x, i: F.hash(F.get("one", i), F.get("one", i + 1), x)))


def _with_grams(passages: DataFrame) -> DataFrame:
    return _with_hashes(passages).withColumn("grams", F.concat("one", "two")).drop("one", "two", "three")


def _notices(spark: SparkSession) -> DataFrame:
    """One row: ``notices``, with family, number of words and three-word runs, and ``all`` runs."""
    made = compute_once(spark.createDataFrame(NOTICES, "family string, text string"), words=_words(F.col("text")))
    listed = made.select("family", F.size("words").alias("size"), F.array_distinct(_runs("words", 3)).alias("runs"))
    return listed.agg(F.collect_list(F.struct("family", "size", "runs")).alias("notices")).withColumn(
        "all", F.array_distinct(F.flatten("notices.runs")))


def _passages() -> Column:
    """``start, size`` of all passages of the ``words`` of a text."""
    def windows(size: int) -> Column:
        step = size // 2
        last = F.ceil(F.greatest(F.size("words") - size, F.lit(0)) / step).cast("int")
        # A text that fits the next smaller size is one passage already.
        enough = F.size("words") > (0 if size == SIZES[0] else step)
        return F.when(enough, F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            (i * step).alias("start"), F.lit(size).alias("size")))).otherwise(F.array())

    return F.concat(*map(windows, SIZES))


def _ordinary(docs: DataFrame) -> list[str]:
    """Passages of the corpus without licence text, each once, in the order of their hashes."""
    share = min(1.0, 2 * SAMPLE_TEXTS / max(docs.count(), 1))
    drawn = docs.where(F.xxhash64("_id", "text") <= int(share * 2**64) - 2**63 - 1).select("text")
    # Some of those drawn are licence text, so a few more are drawn than are kept.
    cut = compute_once(drawn, words=_words(F.col("text"))).select(F.explode(F.transform(
        _passages(), lambda p: F.array_join(F.slice("words", p.start + 1, p.size), " "))).alias("passage"))
    some = cut.where(F.length("passage") <= SAMPLE_LENGTH).distinct().orderBy(
        F.xxhash64("passage"), "passage").limit(2 * SAMPLE_PASSAGES)
    other = some.where(~F.lower("passage").rlike(f"{_CLUES}|copyright|warrant"))
    # Parts of a notice need not name a licence; they are no ordinary text either.
    runs = compute_once(compute_once(other, words=_words(F.col("passage"))), own=_runs("words", 3)).crossJoin(
        F.broadcast(_notices(docs.sparkSession).select("all")))
    kept = runs.where(~F.arrays_overlap("own", "all")).select("passage").orderBy(F.xxhash64("passage"), "passage")
    return [r.passage for r in kept.limit(SAMPLE_PASSAGES).collect()]


def train(docs: DataFrame):
    """Fit the classifier on ``_id, text``; returns the model, its families in order, and the threshold."""
    spark, texts = docs.sparkSession, _ordinary(docs)
    learnt, tested = texts[::2], texts[1::2]
    rows = [(ORDINARY, t, 1.0) for t in learnt or [""]]
    for k, (family, notice) in enumerate(NOTICES):
        around = learnt[k * 20:k * 20 + 20]
        rows += [(family, notice, 40.0)] + [(family, f"{t} {notice}", 2.0) for t in around]
    data = _with_grams(compute_once(spark.createDataFrame(rows, "family string, passage string, weight double"),
                                    words=_words(F.col("passage"))))
    model = Pipeline(stages=[
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(family="multinomial", weightCol="weight", regParam=0.002, maxIter=60)]).fit(data)
    families, scorer = model.stages[0].labels, Pipeline(stages=[]).fit(data)
    scorer.stages = model.stages[1:]
    threshold = 0.5
    if tested:
        ordinary = _score(scorer, families, _with_grams(compute_once(
            spark.createDataFrame([(t,) for t in tested], "passage string"), words=_words(F.col("passage")))))
        threshold = max(threshold, ordinary.approxQuantile("licence", [1 - FALSE_ALARMS], 0.0)[0])
    return scorer, families, threshold


def _score(scorer, families: list[str], grams: DataFrame) -> DataFrame:
    """Add the families that are ``possible`` and the probability of the text being a ``licence`` at all."""
    shares = compute_once(scorer.transform(grams), shares=vector_to_array("probability"))
    named = F.array(*[F.when(F.col("shares")[i] >= POSSIBLE, F.lit(f)) for i, f in enumerate(families) if f != ORDINARY])
    return shares.withColumns({"possible": F.array_compact(named), "licence": 1 - F.col("shares")[families.index(ORDINARY)]}).drop(
        "shares", "probability", "rawPrediction", "prediction", "features")


def _likely(texts: DataFrame, scorer, families: list[str], threshold: float) -> DataFrame:
    """Texts with ``passages`` that may be licence text: all that can pass the threshold or hold part of a notice.

    A passage's odds of being licence text are at most those of a passage without
    words, times the largest factor that any family gives each of its words and
    pairs.  Summing the factors above 1 alone, with repeats, is quicker and never less.
    Factors are logarithms in thousandths, rounded up: short numbers keep the plan small.
    """
    model, none = scorer.stages[-1], families.index(ORDINARY)
    factors = model.coefficientMatrix.toArray()
    weights = np.delete(factors - factors[none], none, 0).max(0)
    base = np.delete(np.exp(model.interceptVector.toArray() - model.interceptVector[none]), none).sum()
    sure = min(threshold, 1 - 1e-9)
    needed = int(np.floor(1000 * np.log(sure / (1 - sure) / base))) - 1
    weight = F.split(F.lit(",".join(map(str, np.ceil(1000 * weights).astype(int)))), ",").cast("array<int>")

    def total(values: Column, worth=lambda x: x) -> Column:
        return F.aggregate(values, F.lit(0), lambda done, x: done + worth(x))

    known = compute_once(_notices(texts.sparkSession).select(F.explode("all").alias("run")), words=F.split("run", " "))
    known = _with_hashes(known).agg(F.array_distinct(F.flatten(F.collect_list("three"))).alias("known"))
    hashed = _with_hashes(compute_once(texts, words=_words(F.col("text")))).crossJoin(F.broadcast(known))
    # The same places of the model's vectors as HashingTF gives.
    placed = compute_once(hashed, shared=F.arrays_overlap("three", "known"), **{
        name: F.transform(name[1:], lambda x: F.pmod(F.hash(x), F.lit(FEATURES))) for name in ("_one", "_two")})
    gains = compute_once(placed, gains=F.transform("_one", lambda x, i: F.greatest(F.get(weight, x), F.lit(0)) + F.greatest(
        F.get(weight, F.get("_two", i)), F.lit(0))))

    def likely(p: Column) -> Column:
        grams = F.concat(F.slice("_one", p.start + 1, p.size), F.slice("_two", p.start + 1, p.size - 1))
        return (F.col("shared") & F.arrays_overlap(F.slice("three", p.start + 1, p.size - 2), "known")) | (
            (total(F.slice("gains", p.start + 1, p.size)) >= needed)
            & (total(F.array_distinct(grams), lambda x: F.get(weight, x)) >= needed))

    return compute_once(gains, passages=F.filter(_passages(), likely)).where(F.size("passages") > 0).select(
        *texts.columns, "passages")


def _cut(texts: DataFrame) -> DataFrame:
    """One row per passage: its ``words``, its ``tokens``, the first one's number ``start``, and each word's ``token``.

    A token is what stands between spaces, with the number of its ``line``.
    """
    tokens = compute_once(texts, words=_words(F.col("text")), tokens=F.flatten(F.transform(
        F.split("text", "\n"), lambda line, i: F.transform(F.filter(F.split(line, r"[ \t\r]+"), lambda x: x != ""),
                                                           lambda x: F.struct(i.alias("line"), x.alias("raw"))))))
    of_word = compute_once(tokens, token=F.flatten(F.transform(
        "tokens.raw", lambda x, i: F.array_repeat(i, F.size(_words(x))))))
    cut = of_word.select("_row", "_id", F.explode(F.transform("passages", lambda p: F.struct(
        F.slice("words", p.start + 1, p.size).alias("words"), F.slice("token", p.start + 1, p.size).alias("token"),
        F.slice("tokens", F.get("token", p.start) + 1, F.get("token", F.least(p.start + p.size, F.size("token")) - 1)
                - F.get("token", p.start) + 1).alias("tokens")))).alias("p")).select("_row", "_id", "p.*")
    return compute_once(cut, start=F.get("token", F.lit(0))).withColumn(
        "token", F.transform("token", lambda x: x - F.col("start")))


def _compared(scored: DataFrame, threshold: float) -> DataFrame:
    """``_row, _id, hit``: what each passage holds, with its first and last token in the text.

    A notice has the place where most of its runs agree that it begins.
    """
    known = F.broadcast(_notices(scored.sparkSession))
    near = compute_once(compute_once(scored, own=_runs("words", 3)).crossJoin(known), near=F.transform(
        F.filter("notices", lambda n: F.array_contains("possible", n.family)), lambda n: F.struct(
            (F.size(F.array_intersect("own", n.runs)) / F.size(n.runs)).alias("same"), n.size.alias("size"),
            n.family.alias("family"), n.runs.alias("runs"))))
    closest = F.coalesce(F.array_max("near.same"), F.lit(0.0))
    other = F.struct(F.lit(0.0).alias("same"), F.lit(0).alias("size"), F.lit("unknown").alias("family"),
                     F.array().cast("array<string>").alias("runs"))
    found = near.select(
        "_row", "_id", "start", "tokens", "token", "own", "licence", closest.alias("closest"), F.inline(F.concat(
            F.filter("near", lambda n: n.same >= CONFIRMED),
            F.when(F.col("licence") > threshold, F.array(other)).otherwise(F.array()))))
    begins = compute_once(found, begins=F.filter(F.transform("own", lambda x, i: F.when(
        F.array_contains("runs", x), i + 1 - F.array_position("runs", x))), lambda x: x.isNotNull()))
    placed = compute_once(begins, begin=F.coalesce(F.array_max(F.transform(F.array_distinct("begins"), lambda x: F.struct(
        F.size(F.filter("begins", lambda y: y == x)).alias("n"), x.alias("word")))).word, F.lit(0)))
    last = F.when(F.col("size") > 0, F.col("begin") + F.col("size")).otherwise(F.size("token")) - 1
    ends = compute_once(placed, a=F.get("token", F.greatest("begin", F.lit(0)).cast("int")),
                        b=F.get("token", F.least(last, F.size("token") - 1).cast("int")))
    return ends.select("_row", "_id", F.struct(
        "same", "size", "licence", (F.col("start") + F.col("a")).alias("first"),
        (F.col("start") + F.col("b")).alias("last"), F.get("tokens.line", "a").alias("line"), "family",
        F.when(F.col("size") > 0, F.col("same")).otherwise(F.col("closest")).alias("similarity"),
        F.array_join(F.slice("tokens.raw", F.col("a") + 1, F.col("b") - F.col("a") + 1), " ").alias("notice")).alias("hit"))


def _best(hits: DataFrame) -> DataFrame:
    """Of hits that overlap in a text the closest and longest notice stays, then the next one clear of it, and so on."""
    order = Window.partitionBy("_row").orderBy("hit.first", "hit.last")
    before = F.max("hit.last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    groups = hits.withColumn("apart", (F.col("hit.first") > before).cast("int")).withColumn(
        "group", F.sum(F.coalesce("apart", F.lit(1))).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = groups.groupBy("_row", "_id", "group").agg(F.sort_array(F.collect_set("hit"), asc=False).alias("hits"))
    kept = F.aggregate("hits", F.slice("hits", 1, 0), lambda done, h: F.when(
        F.exists(done, lambda d: (d.first <= h.last) & (h.first <= d.last)), done).otherwise(F.array_append(done, h)))
    return ranked.select("_id", F.explode(kept).alias("hit"))


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices in all documents, wherever they stand in a text.

    Returns one row per notice found: the id, ``paragraph`` (the number of the
    line where it begins, from 0), ``family`` (or ``unknown``), ``probability``
    of its passage being licence text, ``similarity`` (share of the closest
    notice's three-word runs) and the ``notice`` itself, in one line.  Null and
    empty texts give no rows, and repeated documents repeat their rows.
    """
    source = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
    scorer, families, threshold = train(source)
    # Row numbers tell repeated documents apart; once written they no longer change.
    numbered = source.where(F.col("text").isNotNull()).withColumn("_row", F.monotonically_increasing_id())
    likely = written(_likely(numbered, scorer, families, threshold), "licence-texts")
    scored = _score(scorer, families, _with_grams(_cut(likely)))
    return _best(_compared(scored, threshold)).select(
        F.col("_id").alias(id_column), F.col("hit.line").alias("paragraph"), "hit.family",
        F.col("hit.licence").alias("probability"), "hit.similarity", "hit.notice")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents of the corpus."""
    return scan_licences(spark.read.parquet(table_path(root, "documents")))
