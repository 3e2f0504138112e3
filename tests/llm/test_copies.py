"""Exact copies against a plain grouping by normalised text."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from featurekiln.llm.copies import find_copies
from tests.llm.texts import SCHEMA, odd_rows, random_text


def normal(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").encode()


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[normal(row[1])].append(row[0])
    out = []
    for body, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = max(known) if known else None
        out += [(i, keep, len(ids), hashlib.sha256(body).hexdigest()) for i in ids]
    return out


def order(rows):
    return sorted(rows, key=repr)


def test_groups_match_a_plain_grouping(spark):
    rng = random.Random(5)
    texts = [random_text(rng, 12) for _ in range(30)] + ["ÉTÉ Long", "Été long", "été long"]
    rows = odd_rows() + [(100 + i, rng.choice(texts), "en", "a", 1) for i in range(400)]
    rows += [(1000 + i, "hot copy", "en", "a", 1) for i in range(500)]
    got = find_copies(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert order((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == order(expected(rows))
    kept = [r.text_sha256 for r in got if r.kept]
    assert len(kept) == len(set(kept)) == len({normal(r[1]) for r in rows})


def test_empty_table_and_clashing_columns(spark):
    assert find_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    clash = spark.createDataFrame([(1, "a", 5, "k"), (2, "A", 6, "l")], "doc_id long, text string, keep_id long, digest string")
    assert {(r.doc_id, r.keep_id) for r in find_copies(clash).collect()} == {(1, 2), (2, 2)}
