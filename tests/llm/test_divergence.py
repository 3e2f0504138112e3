"""The audit of sources against plain counting with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from featurekiln.llm import divergence
from tests.llm.texts import SCHEMA, odd_rows, random_text

LOWER = {i: i + 32 for i in range(65, 91)}


def plain(rows, min_documents, k):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= min_documents]
        sources = {s: c for (of, s), c in groups.items() if of == lang}
        whole = Counter()
        for counts in sources.values():
            whole.update(counts)
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        average, own = shares(whole), {s: shares(c) for s, c in sources.items()}
        for s in sources:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((average[t] - own[s][t], t.encode()) for t in kept if sources[s][t] and own[s][t] > average[t])
            for part, found in (("pair", pairs), ("term", terms[:k])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return out


@pytest.mark.parametrize("min_documents, k, held", [(3, 4, 300_000), (1, 50, 10), (10_000, 5, 300_000)])
def test_matches_plain_counting(spark, monkeypatch, min_documents, k, held):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    monkeypatch.setattr(divergence, "PORTION_COUNTS", held)
    rng = random.Random(min_documents)
    rows = odd_rows() + [(5000, "alone", "xx", "only", 1)]
    for i in range(250):
        rows.append((i, random_text(rng, rng.randint(0, 30)) + "é" * rng.randint(0, 4), rng.choice(["en", "de", None]), rng.choice("aaaaabcd"), 1))
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = [tuple(r) for r in divergence.audit_sources(documents, min_documents, k).collect()]
    assert sorted(got) == sorted(plain(rows, min_documents, k))


def test_skyband_keeps_what_few_others_dominate():
    rng = np.random.default_rng(5)
    for size in (0, 1, 40, 3000):
        a, b = rng.integers(0, 30, (2, size))
        dominated = [int(((a[:i] >= a[i]) & (b[:i] <= b[i])).sum()) for i in range(size)]
        assert divergence.skyband(a, b, 3).tolist() == [i for i, n in enumerate(dominated) if n < 3]


def test_no_rows_and_clashing_names(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([("b a", "en", "s", 1, 2), ("a", "en", "t", 1, 2)], "text string, lang string, source string, term long, terms long")
    assert divergence.audit_sources(rows, 1).where("part = 'pair'").count() == 2


def test_counts_are_handed_on_in_a_table_for_each_bucket_of_terms(monkeypatch):
    monkeypatch.setattr(divergence, "HELD_COUNTS", 50)
    words = [a + b for a in "abcdefghij" for b in "klmnopqrst"]
    rows = pa.record_batch([pa.array(["en"] * 3), pa.array(["x", "x", "y"]), pa.array([" ".join(t).encode() for t in (words, words[:20] * 2, words[10:40])])], names=["lang", "source", "text"])
    handed = [part for _ in range(2) for part in divergence._count_terms(4)(iter([rows]))]
    assert [part.num_rows for part in handed] == [4, 4]
    kept = [row for part in divergence._keep_terms(6)(part.select(["counts"]) for part in handed) for row in part.to_pylist()]
    # Ten words are in all three documents of both halves.
    assert sorted(map(tuple, (row.values() for row in kept))) == sorted(("en", source, word, n, 8) for word in words[10:20] for source, n in (("x", 6), ("y", 2)))
