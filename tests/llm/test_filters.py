"""Rules, URLs, licences, benchmark passages, pseudonyms and token ids."""

import os
import re
import textwrap
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from flightlake.llm import pseudonyms as p
from flightlake.llm.decontamination import find_passages, without_passages
from flightlake.llm.licence_scan import (
    CLUES, CONFIRMED, _cut, _likely, _passages, _score, _with_grams, _words, scan_licences, train)
from flightlake.llm.licence_templates import NOTICES
from flightlake.llm.piece_encoding import encode_texts, model_path
from flightlake.llm.quality_rules import keep_good, measure
from flightlake.llm.url_filter import bloom_cascade, judge_urls


def test_measurements(docs):
    repeated = " ".join("one two three four five six seven eight nine".split() * 3)
    texts = ["a b\na b\n\n a b", repeated, None, "", " \t", "# $x |", "é" * 5 + "\x0bz"]
    rows = measure(docs(texts)).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [6, 27, 0, 0, 0, 3, 2]
    assert [r.word_chars for r in rows] == [6, 108, 0, 0, 0, 4, 6]
    assert [r.n_dup_lines for r in rows] == [1, 0, 0, 0, 0, 0, 0]
    assert [r.n_repeat_words for r in rows] == [0, 27, 0, 0, 0, 0, 0]
    assert [r.n_symbols for r in rows] == [0, 0, 0, 0, 0, 3, 0]


def test_suspect_documents_go_only_where_failures_are_common(docs, prose):
    clean, noisy = prose(40), [t.replace(" ", " | ") for t in prose(40, seed=1)]
    table = docs(clean + noisy[:30], source="bad").union(
        docs(clean * 5 + noisy[:1], range(100, 301), source="good")).union(docs(clean[:2], [400, 401], source=None))
    kept = keep_good(table)
    assert kept.columns == table.columns
    assert {r[0]: r[1] for r in kept.groupBy("source").count().collect()} == {"bad": 40, "good": 201, None: 2}


def test_url_rules(spark):
    rules = spark.createDataFrame([("net/", "block"), ("a.net/x/", "allow"), ("org", "block")], "rule string, verdict string")
    urls = ["http://A.net/x/1", "http://b.a.net/y", "http://net/", "http://net", "https://q.org?z#/x", "x.org/", None,
            "http://anet/", "http://a.net/x?/x/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [r.rule for r in got] == ["a.net/x/", "net/", "net/", None, "org", None, None, None, "net/"]
    assert [r.verdict for r in got] == ["allow", "block", "block", "allow", "block", "allow", "allow", "allow", "block"]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_makes_no_mistake_on_its_corpus(spark):
    corpus = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    member = bloom_cascade(corpus.where("hash(key) % 50 = 0"), corpus)
    assert corpus.where(member(F.col("key")) != F.expr("hash(key) % 50 = 0")).count() == 0


def test_long_lists_plan_as_fast_as_short_ones(spark):
    corpus = spark.range(600_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = corpus.where("hash(key) % 2 = 0")
    member = bloom_cascade(listed, corpus)
    begin = time.monotonic()
    wrong = corpus.where(member(F.col("key")) != F.expr("hash(key) % 2 = 0"))
    wrong.explain()
    assert time.monotonic() - begin < 5
    assert wrong.count() == 0


def test_licences(docs, prose):
    plain = prose(60)
    texts = [t + "\nReleased under the MIT License." for t in plain[:3]] + plain[3:] + [
        "Licensed under CC BY-NC 4.0.", None, "", "Licensed under the Foo Bar Baz License, Version 9 of Quux."]
    got = {r.doc_id: (r.family, r.paragraph) for r in scan_licences(docs(texts)).collect()}
    assert {k: v for k, v in got.items() if v[0] != "unknown"} == {
        0: ("MIT", 1), 1: ("MIT", 1), 2: ("MIT", 1), 60: ("CC-BY-NC", 0)}
    assert set(got) <= {0, 1, 2, 60, 63}


def test_licences_wrapped_over_lines(docs, prose):
    plain = prose(60)
    notices = {f: max((n for g, n in NOTICES if g == f), key=len) for f in ("GPL", "MIT", "BSD", "LGPL")}
    wrapped = {f: textwrap.fill(n, 76) for f, n in notices.items()}
    texts = [f"# {plain[0]}\n \n\n# " + wrapped["GPL"].replace("\n", "\n# ") + f"\n\n{plain[1]}",
             "\n" + wrapped["MIT"], "\n".join([*plain[2:30], wrapped["BSD"], *plain[30:40]]),
             wrapped["LGPL"] + "\nReleased under the MIT License.", *plain]
    got = {(r.doc_id, r.paragraph, r.family): r.notice for r in scan_licences(docs(texts)).collect()}
    assert set(got) == {(0, 3, "GPL"), (1, 1, "MIT"), (2, 28, "BSD"), (3, 0, "LGPL"), (3, 2, "MIT")}
    assert got[2, 28, "BSD"] == notices["BSD"] and got[1, 1, "MIT"] == notices["MIT"]


def test_licences_in_lines_of_any_length(docs, prose):
    notice, words = "Released under the MIT License.", prose(1, words=10_000, seed=5)[0].split()
    texts = [" ".join(words[:n // 3] + [notice] + words[n // 3:n]) for n in (0, 12, 40, 120, 400, 2000, 10_000)]
    two = f"{texts[4]} {NOTICES[8][1]} {notice}"
    got = sorted((r.doc_id, r.family, r.notice) for r in scan_licences(docs([*texts, two, *prose(40)])).collect())
    assert got == sorted([(i, "MIT", notice) for i in range(7)] + [(7, "MIT", notice)] * 2 + [(7, "GPL", NOTICES[8][1])])


def test_every_notice_has_its_own_family(docs, prose):
    plain = prose(len(NOTICES), words=200, seed=6)
    texts = [f"{t[:500]} {notice} {t[500:]}" for t, (_, notice) in zip(plain, NOTICES)]
    got = [(r.doc_id, r.family) for r in scan_licences(docs(texts)).orderBy("doc_id").collect()]
    assert got == [(i, family) for i, (family, _) in enumerate(NOTICES)]


def test_licences_in_odd_tables(docs):
    notice = "Licensed under the Apache License, Version 2.0."
    assert scan_licences(docs([])).collect() == []
    assert scan_licences(docs([None, "", " \n"])).collect() == []
    same = docs([notice] * 3, [5, 5, None]).selectExpr("*", "1 as hit", "2 as _row", "3 as tokens", "4 as words")
    assert sorted((r.doc_id or 0, r.family) for r in scan_licences(same).collect()) == [
        (0, "Apache-2.0"), (5, "Apache-2.0"), (5, "Apache-2.0")]


def test_no_notice_is_confirmed_without_a_clue():
    for _, notice in NOTICES:
        words = re.sub(r"[^a-z0-9: ]+", " ", re.sub(CLUES, lambda m: re.sub(r"\w+", "?", m[0]).replace("?", "0clue0"),
                                                  notice.lower())).split()
        runs = {tuple(words[i:i + 3]) for i in range(len(words) - 2)}
        assert sum(not any("0clue0" in w for w in run) for run in runs) < CONFIRMED * len(runs), notice


# Made up for the test: licence text in none of the usual terms.
UNUSUAL = ("This program is free software: you can modify it under the terms published by the Free Software Foundation, "
           "either version 3 or (at your option) any later version.")


def test_licence_text_without_a_clue(docs, prose):
    assert not re.search(CLUES, UNUSUAL.lower())
    plain = prose(60)
    got = {(r.doc_id, r.family) for r in scan_licences(docs([f"{plain[0]}\n{UNUSUAL}\n{plain[1]}", *plain])).collect()}
    assert got == {(0, "unknown")}


def test_no_likely_passage_is_passed_over(docs, prose):
    plain = prose(60, words=150)
    texts = docs([UNUSUAL, f"{plain[0]} {UNUSUAL} {plain[1]}", " ".join(["software version"] * 90), *plain, "", NOTICES[8][1]])
    table = texts.selectExpr("doc_id as _id", "text", "doc_id as _row")
    scorer, families, _ = train(table)
    every = table.withColumn("words", _words(F.col("text"))).withColumn("passages", _passages()).drop("words")

    def above(found, threshold):
        rows = _score(scorer, families, _with_grams(_cut(found))).where(F.col("licence") > threshold)
        return sorted((r._id, r.start, len(r.words)) for r in rows.select("_id", "start", "words").collect())

    for threshold in (0.02, 0.5, 0.9):
        expected = above(every, threshold)
        assert expected and above(_likely(table, scorer, families, threshold), threshold) == expected


def test_benchmark_passages(spark, docs, prose):
    items = prose(8, words=50, seed=9) + ["short item of six words here"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    text = prose(1, words=300, seed=10)[0].split()
    edited = items[2].split()
    edited[25] = "changed"
    texts = [" ".join(text[:77]) + " " + items[0] + " " + " ".join(text[77:]), items[1].upper().replace(" ", "!! "),
             " ".join(text[:31] + edited + text[31:]), items[3], " ".join(text), None, "", items[4][:120], items[8]]
    got = {(r.doc_id, r.item_id) for r in find_passages(docs(texts), benchmark).collect()}
    assert got == {(0, 0), (1, 1), (2, 2), (3, 3), (8, 8)}
    table = docs(texts)
    clean = without_passages(table, benchmark)
    assert clean.columns == table.columns and {r.doc_id for r in clean.collect()} == {4, 5, 6, 7}
    assert find_passages(table, benchmark.limit(0)).count() == 0


def test_pseudonyms_keep_format_and_links(docs):
    # Personal data and keys made up for the test.
    texts = ["Call +1 (743) 555-3824 on 2024-02-29.", "again +1 743 555 3824, card 4111 1111 1111 1111", None, "",
             "mail a.b7@example.com from 10.1.2.3, not v1.2.3.4 or 31.02.2024 or 4111111111111112", "plain"]
    rows = p.hide_personal_data(docs(texts), b"k" * 32, count_column="n").orderBy("doc_id").collect()
    assert [r.n for r in rows] == [2, 2, 0, 0, 2, 0]
    phones = [re.sub(r"\D", "", re.search(r"\+[\d ()-]+", r.text)[0])[:11] for r in rows[:2]]
    assert phones[0] == phones[1] != "17435553824"
    card = re.search(r"card ([\d ]+)", rows[1].text)[1].replace(" ", "")
    assert p._luhn(card) and card != "4111111111111111"
    assert rows[4].text.endswith("not v1.2.3.4 or 31.02.2024 or 4111111111111112") and "@example.com" in rows[4].text
    assert rows[2].text is None and rows[5].text == "plain"


def test_pseudonyms_of_printed_account_numbers():
    # Account and card numbers made up for the test, or public examples.
    def swap(text):
        return p.pseudonymise(text, b"k" * 32)

    plain, n = swap("DE89370400440532013000")
    assert n == 1 and plain != "DE89370400440532013000" and p._iban(plain)
    grouped = " ".join(plain[i:i + 4] for i in range(0, 22, 4))
    assert swap("to DE89 3704 0044 0532 0130 00.") == (f"to {grouped}.", 1)
    assert swap("DE89 3704 0044 0532 0130 00 EUR 4111 1111 1111 1111")[1] == 2
    belgian, n = swap("BE68 5390 0754 7034 EUR 20")
    assert n == 1 and belgian.endswith(" EUR 20") and p._iban(belgian[:19].replace(" ", ""))
    card, n = swap("AB12 4111 1111 1111 1111")
    assert n == 1 and card.startswith("AB12 ") and "4111 1111 1111 1111" not in card


@pytest.mark.parametrize("name", ["josé.perez", "jose\u0301.perez", "иван", "Ünal7"])
def test_pseudonyms_of_mail_names_beyond_ascii(name):
    # Mail addresses made up for the test.
    text, n = p.pseudonymise(f"an {name}@example.com, bitte", b"k" * 32)
    new = re.fullmatch(r"an (.+)@example\.com, bitte", text)[1]
    assert n == 1 and len(new) == len(name)
    assert all(a != b or not a.isalnum() for a, b in zip(name[:2], new[:2])) or new != name
    assert not set(re.split(r"\W+", name)) & set(re.split(r"\W+", new))


@pytest.mark.parametrize("size", [1, 2, 10, 997])
def test_permutation(size):
    assert sorted(p.permute(i, size, b"key", "x") for i in range(size)) == list(range(size))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_pieces_round_trip_with_their_places(docs):
    texts = ["Hello  world", " a", "é１ｘ \n\t", None, "", "word " * 3000, "a▁b"]
    model = sentencepiece.SentencePieceProcessor(model_file=model_path())
    for row, text in zip(encode_texts(docs(texts), model_path()).orderBy("doc_id").collect(), texts):
        assert row.ids == model.encode(text or "") and row.decoded == model.decode(row.ids)
        source = (text or "").encode()
        assert b"".join(source[a:b] for a, b in zip(row.begins, row.ends)) == source
        assert (np.diff(row.begins) >= 0).all()
