"""Word splitting against a regular expression, on odd texts."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlake.llm.words import HashTable, shingles, split_words

TEXTS = ["Ab  c\n\td", None, "", " ", "x", "é É AB ab c", " a b", "b " + "q" * 700_000 + " z", "c"]


def _words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def _check(texts):
    split = split_words(pa.array(texts, pa.string()))
    seen = {}
    for i, text in enumerate(texts):
        found = split.hashes[split.offsets[i]:split.offsets[i + 1]].tolist()
        assert len(found) == len(_words(text))
        for word, value in zip(_words(text), found):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_odd_texts():
    _check(TEXTS)
    _check([])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("aAbé \t\n\x0b|"), max_size=12), max_size=8))
def test_any_texts(texts):
    _check(texts)


def test_shingles_of_short_texts_stand_for_the_whole_sequence():
    found, at = shingles(split_words(pa.array(["a b c d", "a b", "b a", "", "a b"])), 3)
    assert np.diff(at).tolist() == [2, 1, 1, 0, 1]
    assert found[2] == found[4] != found[3]


def test_hash_table_finds_what_it_holds():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    assert (HashTable(keys).find(keys) == np.arange(len(keys))).all()
    assert (HashTable(keys[::2]).find(keys[1::2]) == -1).all()
    assert (HashTable(keys[:0]).find(np.zeros(3, np.uint64)) == -1).all()
