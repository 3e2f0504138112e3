"""Accuracy on held-out texts of made-up languages, and odd rows."""

from __future__ import annotations

import random

from featurekiln.llm.language import identify_language
from tests.llm.texts import SCHEMA, odd_rows

SYLLABLES = {"en": "the ing er an th wh ed".split(), "de": "sch ein ung er ich ge ß".split(), "fr": "eau oi é que aux le ç".split()}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_texts_without_or_with_false_declarations_are_recognised(spark):
    rng = random.Random(8)
    rows, truth = [], {}
    for i in range(600):
        lang = rng.choice(list(SYLLABLES))
        truth[i] = lang
        declared = lang if i % 3 else rng.choice([None, "en", "xx"])
        rows.append((i, text(rng, lang, rng.randint(8, 40)), declared, f"www{i % 7}.example.{lang}", 1))
    got = identify_language(spark.createDataFrame(rows, SCHEMA)).where("language_kept").collect()
    assert len(got) == len(rows)
    assert sum(r.language == truth[r.doc_id] for r in got) >= 0.98 * len(rows)


def test_hosts_decide_where_the_text_does_not(spark):
    rng = random.Random(8)
    rows = [(i, text(rng, lang, 30), lang, lang + "-host", 1) for i in range(300) for lang in SYLLABLES]
    rows += [(1000, "er", None, "de-host", 1), (1001, "er", None, "en-host", 1)]
    got = {r.doc_id: r.language for r in identify_language(spark.createDataFrame(rows, SCHEMA)).where("doc_id >= 1000").collect()}
    assert got == {1000: "de", 1001: "en"}


def test_odd_rows_and_unlabelled_tables(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    got = identify_language(docs)
    assert got.columns[:5] == docs.columns and got.count() == len(odd_rows())
    assert {r.language for r in got.where("text is null or text = '' or text = ' '").collect()} == {"und"}
    bare = identify_language(spark.createDataFrame([(1, "some text", None, None, None)], SCHEMA)).first()
    assert (bare.language, bare.language_kept) == ("und", False)
    assert identify_language(spark.createDataFrame([], SCHEMA)).count() == 0


def test_other_columns_may_have_any_name(spark):
    rows = [(i, text, lang, "news.example.de", i, i, i, i, i) for i, (text, lang) in enumerate([("der Fluss und die Steine", "de"), ("the river and the stones", "en")] * 3)]
    names = ["host", "mix", "_mix", "evidence", "Best"]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} long" for n in names))
    got = identify_language(table).orderBy("doc_id").collect()
    assert [[r[n] for n in names] for r in got] == [[i] * 5 for i in range(6)]
    assert [r["language"] for r in got] == ["de", "en"] * 3
