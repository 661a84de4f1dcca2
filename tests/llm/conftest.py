"""Small made-up document tables for the text operators."""

import os

import pytest

# Tasks run in their own Python processes, which must find the library too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture
def docs(spark):
    """Make a documents table from texts; ids count from 0 unless given."""
    def make(texts, ids=None, source="host"):
        rows = [(i, t, "en", source, None if t is None else len(t))
                for i, t in zip(range(len(texts)) if ids is None else ids, texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return make


@pytest.fixture
def prose():
    """Reproducible texts of invented words."""
    import random

    def make(count, words=60, seed=0, vocabulary=400):
        rng = random.Random(seed)
        names = ["".join(rng.choice("bdfklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
                 for _ in range(vocabulary)]
        return [" ".join(rng.choice(names) for _ in range(words)) for _ in range(count)]
    return make
