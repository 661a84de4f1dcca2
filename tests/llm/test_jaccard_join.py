"""The grouped prefix join against all pairs of small tables."""

import pytest

from flightlake.llm.jaccard_join import jaccard_components, one_per_component


def _sets(texts, size=3):
    words = [(t or "").encode().lower().split() for t in texts]
    return [{tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set() for w in words]


def _expected(ids, sets, percent=90):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [min((ids[k] for k, x in enumerate(label) if x == own and ids[k] is not None), default=None)
            for own in label]


def _near_copies(prose):
    """Copies with one to four changed words, so that some links need a go-between."""
    texts = prose(12, words=120)
    out = list(texts)
    for k, text in enumerate(texts[:6]):
        words = text.split()
        for n in range(1, 5):
            edited = words.copy()
            for place in range(n):
                edited[(17 * k + 23 * place + n) % len(words)] = f"new{n}{place}"
            out.append(" ".join(edited))
    return out


@pytest.mark.parametrize("case", ["near", "odd"])
def test_components_equal_brute_force(docs, prose, case):
    if case == "near":
        texts, ids = _near_copies(prose), None
    else:
        long = " ".join(f"w{i}" for i in range(3000))
        texts = ["A b", "a  B", "a b c", None, "", " \n", long, long + " end", "b a", "a b c", "x"]
        ids = [9, 8, 3, 4, None, 5, 6, 2, None, 3, None]
    ids = list(range(len(texts))) if ids is None else ids
    sets = _sets(texts)
    got = jaccard_components(docs(texts, ids)).collect()
    want = sorted(zip(ids, map(len, sets), _expected(ids, sets)), key=str)
    assert sorted([(r.doc_id, r.n_shingles, r.component_id) for r in got], key=str) == want


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_texts_with_shared_passages_and_long_ones(docs, prose, size, percent):
    """Passages that several texts share link nothing; edited copies link, also of texts with thousands of words."""
    texts, passages = prose(30, words=90, seed=8), prose(4, words=60, seed=9)
    texts = [t + " " + passages[i % 4] for i, t in enumerate(texts)] + _near_copies(prose)
    for k, text in enumerate(prose(4, words=2500, seed=10, vocabulary=3000)):
        words = text.split()
        for step in (10_000, 60, 45, 24, 9):
            texts.append(" ".join([*(f"x{k}" if i % step == step - 1 else w for i, w in enumerate(words)), passages[k]]))
    ids = list(range(len(texts)))
    got = jaccard_components(docs(texts), shingle_words=size, percent=percent).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == _expected(ids, _sets(texts, size), percent)


def test_columns_may_have_any_name(docs):
    table = docs(["a b c", "a b c"]).withColumnsRenamed({"lang": "_k1", "source": "__1"})
    assert [tuple(r) for r in one_per_component(table).collect()] == [(0, "a b c", "en", "host", 5)]


def test_empty_table(docs):
    assert jaccard_components(docs([])).count() == 0


def test_one_row_of_each_component_stays(docs):
    texts = ["a b c d", "A b c d", "other words here", "", "", None, "same id text"]
    table = docs(texts, [1, 2, 7, 4, 4, 5, 7])
    kept = one_per_component(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [
        (1, "a b c d"), (7, "other words here"), (7, "same id text")]
    assert kept.where("coalesce(text, '') = ''").count() == 2  # the repeated row once, and the null text


def test_copies_with_two_changed_words_count_as_one(docs):
    words = [f"w{i}" for i in range(100)]
    edited = words.copy()
    edited[30], edited[60] = "new", "other"
    table = docs([" ".join(words), " ".join(edited)])
    # Five-word runs: 86 of 106 are shared; three-word runs: 92 of 104.
    assert [r.doc_id for r in one_per_component(table).collect()] == [0]
    assert jaccard_components(table).select("component").distinct().count() == 2
