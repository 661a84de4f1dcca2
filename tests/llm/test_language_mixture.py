"""Language mixtures: held-out accuracy, sets of languages, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlake.llm.language_mixture import estimate_shares, identify


@pytest.fixture
def tongues(prose):
    """Texts of three invented languages, which share letters but not their order."""
    plain = prose(60, words=40, seed=5)
    return {"aa": plain, "bb": [" ".join(w[::-1] + "en" for w in t.split()) for t in prose(60, words=40, seed=6)],
            "cç": [" ".join("ça" + w[::2] for w in t.split()) for t in prose(60, words=40, seed=7)]}


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in enumerate(rows)],
                                 "doc_id long, text string, lang string, lettered string")


def test_held_out_texts_and_mixtures(spark, tongues):
    rows = [(t, lang) for lang, texts in tongues.items() for t in texts]
    both = tongues["aa"][0] + " " + tongues["aa"][1] + " " + tongues["bb"][0]
    rows += [(both, None), (tongues["cç"][3].upper().replace("ÇA", "ça") * 300, None)]
    found = identify(table(spark, rows), F.col("doc_id") % 4 == 2).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:180]] == [lang for _, lang in rows[:180]]
    assert [r.held_out for r in found[:4]] == [False, False, True, False]
    assert all(0 <= r.score <= 1 for r in found)
    mixed = found[180]
    assert mixed.lang_pred == "aa" and [x.lang for x in mixed.languages] == ["aa", "bb"]
    assert mixed.score == pytest.approx(2 / 3, abs=0.05)
    assert found[181].lang_pred == "cç"


def test_held_out_labels_change_nothing(spark, tongues):
    rows = [(t, lang) for lang, texts in tongues.items() for t in texts]
    other = [(t, "zz" if i % 4 == 2 else lang) for i, (t, lang) in enumerate(rows)]
    first, second = [identify(table(spark, r), F.col("doc_id") % 4 == 2).orderBy("doc_id").collect() for r in (rows, other)]
    assert [(r.lang_pred, round(r.score, 9)) for r in first] == [(r.lang_pred, round(r.score, 9)) for r in second]


def test_texts_without_letters_and_tables_without_languages(spark, tongues):
    texts = [None, "", "12 + 34", "€ – ☃", "é", "x"]
    found = identify(table(spark, [(tongues["aa"][0], "aa"), *[(t, None) for t in texts]]), F.lit(False)).orderBy("doc_id")
    assert [r.lang_pred for r in found.collect()] == ["aa", "und", "und", "und", "und", "aa", "aa"]
    unlabelled = identify(table(spark, [("word", None)]), F.lit(False)).collect()
    assert [(r.lang_pred, r.score, r.languages) for r in unlabelled] == [("und", 0.0, [])]
    assert identify(table(spark, [("word", "aa")]).limit(0), F.lit(False)).count() == 0


def test_shares_are_the_most_likely_ones():
    """Against a fine grid of shares for two languages, without a prior's pull on a long text."""
    rng = np.random.default_rng(2)
    words = np.log(rng.random((4000, 2)))
    shares, reached = estimate_shares(words, np.array([0, 4000]), np.ones((1, 2)), np.array([0.5, 0.5]))
    grid = np.linspace(0.001, 0.999, 999)
    totals = [np.log(np.exp(words) @ [g, 1 - g]).sum() for g in grid]
    assert reached[0] == pytest.approx(max(totals), abs=0.05) and shares.sum() == pytest.approx(1)
