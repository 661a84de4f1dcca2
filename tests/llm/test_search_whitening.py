"""Lexical search against brute force, and whitening against exact and dense arithmetic."""

import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from flightlake.llm import lexical_search
from flightlake.llm.lexical_search import search
from flightlake.llm.whitening import pivoted_cholesky, rotate_columns, whiten

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(texts, items, k=10):
    """Every document scored for every item."""
    docs = [Counter(terms(t)) for t in texts]
    n_docs, n_terms = sum(map(bool, docs)), sum(sum(d.values()) for d in docs)
    held = Counter(t for d in docs for t in d)
    out = []
    for item, text in items.items():
        found = []
        for i, doc in enumerate(docs):
            length = 10 + 90 * sum(doc.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * doc[t] // (1000 * doc[t] + 8 * length)) for t in set(terms(text)) if doc[t])
            if score > 0:
                found.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k])]
    return sorted(out)


@pytest.fixture
def corpus(prose):
    texts = prose(150, words=30, seed=3, vocabulary=90)
    return texts + texts[:40] * 2 + [None, "", "...", "Élan élan x9 X9", "a" * 70_000, " ".join(texts[:60])]


@pytest.mark.parametrize("at_once", [1000, 2])
def test_search_equals_scoring_every_document(spark, docs, corpus, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
    items = {1: corpus[0], 2: corpus[7][:60] + " unseen", 3: "X9 élan", 4: None, 5: "", 6: "?!", 7: corpus[20] + corpus[30],
             8: "a" * 70_000}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = search(docs(corpus).repartition(5), table).collect()
    assert sorted(map(tuple, found)) == ranked(corpus, items)


def test_search_merges_repeated_items_and_takes_text_ids(spark, docs, corpus):
    table = spark.createDataFrame([("q", corpus[0]), ("q", corpus[1]), ("q", corpus[0])], "item_id string, text string")
    named = docs(corpus).selectExpr("lpad(doc_id, 4, '0') as doc_id", "text", "1 as score", "2 as item")
    assert [(r.item_id, r["rank"], int(r.doc_id), r.score) for r in search(named, table, k=3).orderBy("rank").collect()] == ranked(
        corpus, {"q": corpus[0] + " " + corpus[1]}, 3)


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search(docs([]), items).count() == 0 and search(docs(["word"]), items.limit(0)).count() == 0


def test_jacobi_columns_of_cholesky_factor_are_eigenvectors():
    rng = np.random.default_rng(0)
    data = rng.normal(size=(40, 9)) @ np.diag(10.0 ** -np.arange(9))
    data[:, 8] = data[:, 0] + data[:, 1]
    scatter = data.T @ data
    factor = pivoted_cholesky(scatter)
    assert factor.shape == (9, 8) and np.allclose(factor @ factor.T, scatter, rtol=1e-12, atol=1e-12)
    rotated = rotate_columns(factor)
    norms = (rotated * rotated).sum(0)
    assert np.allclose(norms, np.linalg.eigvalsh(scatter)[::-1][:8], rtol=1e-6, atol=1e-12)
    directions = rotated / np.sqrt(norms)
    assert np.allclose(directions.T @ directions, np.eye(8), atol=1e-9)


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, i) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, x long")


def test_whitening_of_distinct_vectors(spark):
    rng = np.random.default_rng(1)
    good = rng.normal(size=(60, 5)).astype(np.float32).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0], []]
    rows, model = whiten(vectors(spark, good + good[:1] * 30 + odd), components=3)
    found = {r.vec_id: r for r in rows.collect()}
    assert sorted(found) == list(range(90))

    x = np.floor(64 * np.array(good, float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert model.count == n and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1][:3] / values.sum(), rtol=1e-9)
    want = (x - sums / n) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(np.abs(want), np.abs([found[i].whitened for i in range(60)]), atol=1e-8)
    assert found[75].whitened == found[0].whitened
    exact = [sum((Fraction(n) * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    assert [found[i].deviation for i in range(60)] == exact


@pytest.mark.parametrize("rows", [[], [None], [[]], [[0.5, 0.25]] * 4])
def test_whitening_without_variation(spark, rows):
    found, model = whiten(vectors(spark, rows))
    assert model.explained.tolist() == [] and [(r.deviation, r.whitened) for r in found.collect()] == [
        (0, []) for r in rows if r]


def test_far_vectors_have_no_exact_deviation(spark):
    found, _ = whiten(vectors(spark, [[1e30, 0.0], [0.0, 1.0], [1.0, 0.0]]))
    assert [r.deviation for r in found.collect()] == [None] * 3
