"""Trained operators: exact base scores, held-out accuracy, and odd rows."""

import math
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightlake.llm.language_model import Model, log10_likelihood, score_texts
from flightlake.llm.quality_classifier import classify
from flightlake.llm.toxicity import find_toxic, maximal_segments, train, word_keys
from flightlake.llm.words import split_words


@pytest.fixture
def held_out(spark):
    return F.col("doc_id") % 5 == 0


def test_forward_recursion_adds_up_all_state_paths():
    rng = np.random.default_rng(0)
    start, move, emit = rng.random(2), rng.random((2, 2)), rng.random((5, 2))
    text = [0, 3, 4, 1]
    total = 0.0
    for path in np.ndindex(*[2] * len(text)):
        p = start[path[0]] * emit[text[0], path[0]]
        for t in range(1, len(text)):
            p *= move[path[t - 1], path[t]] * emit[text[t], path[t]]
        total += p
    got = log10_likelihood(Model(start, move, emit), [np.array(text), np.array([2])])
    assert got[0] == pytest.approx(math.log10(total)) and got[1] == pytest.approx(math.log10(start @ emit[2]))


def test_language_model_counts_and_gain(docs, prose, held_out):
    texts = prose(60, seed=1) + [t.replace(" ", "ung ").upper() for t in prose(60, seed=2)] + [None, "", "word"]
    rows = score_texts(docs(texts), held_out).orderBy("doc_id").collect()
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    n, v = sum(counts.values()), len(counts)
    for row, words in zip(rows, tokens):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
    tested = [r for r in rows if r.held_out]
    assert sum(r.score for r in tested) > sum(r.base_score for r in tested)


def _labels(spark, values, name):
    return spark.createDataFrame([(i, int(v)) for i, v in enumerate(values)], f"doc_id long, {name} int")


def test_quality_is_learnt_for_unseen_words(spark, docs, prose, held_out):
    good = prose(100, seed=3)
    bad = [" ".join(w + "%%%" for w in t.split()) for t in prose(100, seed=4, vocabulary=4000)]
    texts = [t for pair in zip(good, bad) for t in pair] + [None, ""]
    labels = _labels(spark, [i % 2 == 0 for i in range(200)], "quality")
    got = classify(docs(texts), labels, "quality", held_out).orderBy("doc_id").collect()
    assert len(got) == 202 and all(0 <= r.score <= 1 for r in got)
    tested = [r for r in got[:200] if r.held_out]
    assert sum(r.predicted == (r.doc_id % 2 == 0) for r in tested) >= 0.95 * len(tested)


def test_toxic_passages_are_placed(spark, docs, prose, held_out):
    # "grobian" stands for an insult made up for the test; its endings vary.
    texts = prose(240, seed=5)
    for i in range(0, 240, 2):
        words = texts[i].split()
        words[10], words[40] = f"grobian{'aeiou'[i % 5]}", f"grobian{i}"
        texts[i] = " ".join(words)
    labels = _labels(spark, [i % 2 == 0 for i in range(240)], "toxic")
    got = find_toxic(docs(texts + [None, ""]), labels, "toxic", held_out).orderBy("doc_id").collect()
    tested = [r for r in got[:240] if r.held_out]
    assert sum(r.predicted == (r.doc_id % 2 == 0) for r in tested) >= 0.95 * len(tested)
    assert any(b"grobian" in texts[0].encode()[x.begin:x.end] for x in got[0].passages)
    assert not got[240].passages and not got[241].passages


def test_words_of_few_texts_are_learnt(spark, prose):
    # "zwockel" stands for an insult made up for the test; three texts have it, all toxic.
    texts = prose(200, seed=6)
    rows = [(t + " zwockel" * (i < 3), 4 * i + 1, int(i < 10)) for i, t in enumerate(texts)]
    model = train(spark.createDataFrame(rows, "text string, key long, label int"))
    base = 10.5 / 201
    rate = (3 + 4 * base) / 7
    keys = word_keys(split_words(pa.array(["zwockel"])))[0]
    known = [model.odds[model.keys == k] for k in keys if k in model.keys]
    assert known[-1] == pytest.approx(math.log(rate / (1 - rate)) - math.log(base / (1 - base)))


def test_without_labels_every_document_still_gets_a_score(spark, docs, held_out):
    none = _labels(spark, [], "label")
    for operator in (classify, find_toxic):
        got = operator(docs(["some text", None]), none, "label", held_out).collect()
        assert len(got) == 2 and all(0 <= r.score <= 1 for r in got)


def test_segments_are_maximal():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], float)
    assert maximal_segments(scores) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_segments_follow_their_definition():
    def best_first(scores, at=0):
        """The highest-scoring segment, then the same on both sides of it."""
        sums = np.concatenate(([0.0], np.cumsum(scores)))
        top = max(((sums[b] - sums[a], -a, b) for a in range(len(scores)) for b in range(a + 1, len(sums))), default=(0, 0, 0))
        if top[0] <= 0:
            return []
        score, a, b = top[0], -top[1], top[2]
        return best_first(scores[:a], at) + [(at + a, at + b, score)] + best_first(scores[b:], at + b)

    rng = np.random.default_rng(3)
    for _ in range(300):
        scores = rng.normal(rng.uniform(-1, 0.5), 1, rng.integers(0, 25))
        got, expected = maximal_segments(scores), best_first(scores)
        assert [x[:2] for x in got] == [x[:2] for x in expected]
        np.testing.assert_allclose([x[2] for x in got], [x[2] for x in expected])


@pytest.mark.parametrize("drift", [-0.5, 0.0, 0.2])
def test_segments_of_very_long_texts(drift):
    scores = np.random.default_rng(4).normal(drift, 1, 500_000)
    begin = time.monotonic()
    assert maximal_segments(scores)
    assert time.monotonic() - begin < 20
