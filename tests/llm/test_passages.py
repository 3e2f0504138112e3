"""Removed passages against a plain search over all windows."""

from __future__ import annotations

import random
import re

import pytest

from featurekiln.llm import passages
from tests.llm.texts import SCHEMA, odd_rows, random_text


def plain(rows):
    words = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text, *_ in rows]
    first = {}
    for doc_id, w in words:
        if doc_id is not None:
            for i in range(len(w) - 12):
                key = tuple(w[i : i + 13])
                first[key] = min(doc_id, first.get(key, doc_id))
    out = []
    for doc_id, w in words:
        gone = {i + k for i in range(len(w) - 12) if doc_id is not None and first[tuple(w[i : i + 13])] < doc_id for k in range(13)}
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("portion", [1_000_000, 300])
def test_matches_a_plain_search(spark, monkeypatch, portion):
    monkeypatch.setattr(passages, "PORTION_WORDS", portion)
    rng = random.Random(portion)
    shared = [random_text(rng, n) for n in (12, 13, 14, 25, 60)]
    rows = odd_rows()
    for i in range(150):
        parts = [random_text(rng, rng.randint(0, 30)) for _ in range(3)]
        for _ in range(rng.randint(0, 3)):
            parts.insert(rng.randint(0, len(parts)), rng.choice(shared))
        rows.append((1000 - i, " ".join(parts), "en", "a", 1))
    rows += [rows[-1], (2000, "same " * 100, "en", "a", 1), (2001, "same " * 50 + "end", "en", "a", 1), (2002, None, "en", "a", 1)]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain(rows), key=repr)


def test_empty_table(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
