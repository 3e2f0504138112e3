"""Runs of repeated words against a plain search of every period."""

from __future__ import annotations

import random

import pytest

from featurekiln.llm import runs
from tests.llm.texts import SCHEMA, odd_rows, random_text


def plain(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def expected(rows):
    out = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        found = plain(words)
        gone = {i for start, length, period in found for i in range(start + period, start + length)}
        out.append((doc_id, len(words), found, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("portion", [200_000, 50])
def test_matches_a_plain_search(spark, monkeypatch, portion):
    monkeypatch.setattr(runs, "PORTION_WORDS", portion)
    monkeypatch.setattr(runs, "NUMBERED_WORDS", portion)
    rng = random.Random(portion)
    rows = odd_rows()
    for i in range(300):
        parts = [random_text(rng, rng.randint(0, 12))]
        for _ in range(rng.randint(0, 4)):
            parts += [random_text(rng, rng.randint(1, 5)) * rng.randint(1, 9), " ".join(rng.choice("ab") for _ in range(rng.randint(0, 25)))]
        rows.append((i, " ".join(parts), "en", "a", 1))
    rows += [rows[-1], (900, "same " * 5, "en", "a", 1), (901, "same " * 6, "en", "a", 1), (902, "ha ho " * 2000 + "end", "en", "a", 1)]
    rows += [(903, "".join(f"x{i} " + "ha " * 6 for i in range(300)), "en", "a", 1)]
    got = runs.collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    got = [(r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in got]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)
    assert any(len(r[2]) > 1 for r in got)


def test_other_columns_may_have_any_name(spark):
    rows = spark.createDataFrame([(7, "a a a a a a b", 1, 2)], "key long, body string, runs long, id long")
    got = runs.collapse_runs(rows, "key", "body").first()
    assert got.asDict(recursive=True) == {"key": 7, "n_words": 7, "runs": [{"start": 0, "length": 6, "period": 1}], "collapsed_text": "a b"}


def test_empty_table(spark):
    assert runs.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digests(spark):
    """One text with two equally repetitive runs and a stronger one; its digests written out by hand."""
    from hashlib import sha256

    from featurekiln.llm import queries

    text = "a a a a a a b c d c d c d c d e e e e e e e"
    got = queries.run_digests(spark.createDataFrame([(1, text, "en", "a", 1), (2, None, "en", "a", 1)], SCHEMA)).orderBy("doc_id").collect()
    digest = lambda s: sha256(s.encode()).hexdigest()
    assert tuple(got[0]) == (1, 3, 15, 7, 1, 7000, digest("0,6,1\n7,8,2\n15,7,1\n"), digest("a b c d e"))
    assert tuple(got[1]) == (2, 0, None, None, None, None, digest(""), digest(""))
