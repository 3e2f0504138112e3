"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from featurekiln.llm import near
from featurekiln.llm.words import word_hashes
from tests.llm.texts import SCHEMA, odd_rows


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, row in enumerate(rows):
        groups.setdefault(find(i), []).append(row[0])
    least = {k: min((i for i in ids if i is not None), default=None) for k, ids in groups.items()}
    return [(row[0], len(sets[i]), least[find(i)]) for i, row in enumerate(rows)]


@pytest.mark.parametrize("portion", [1_000_000, 2000])
def test_matches_a_comparison_of_all_pairs(spark, monkeypatch, portion):
    monkeypatch.setattr(near, "PORTION_WORDS", portion)
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(200))
    rows = odd_rows()
    for family in range(60):
        words = [word() for _ in range(rng.choice([3, 7, 8, 9, 12, 30, 100, 300]))]
        for _ in range(rng.randint(1, 9)):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 25))):
                copy[rng.randrange(len(copy))] = word()
            rows.append((rng.randrange(100, 10**6), " ".join(copy + [word() for _ in range(rng.randint(0, 3))]), "en", "a", 1))
            words = copy if rng.random() < 0.3 else words
    got = near.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain(rows), key=repr)


@pytest.mark.parametrize("portion", [1_000_000, 3000])
def test_a_linked_pair_among_many_pages_of_one_template(spark, monkeypatch, portion):
    """All pages share 100 shingles.  Two have few of their own and are linked; all others are just too different."""
    monkeypatch.setattr(near, "PORTION_WORDS", portion)
    template = " ".join(f"t{i}" for i in range(104))
    rows = [(i, template + "".join(f" p{i}w{k}" for k in range(15 if i in (57, 311) else 20)), "en", "a", 1) for i in range(400)]
    got = near.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows))
    assert [r[0] for r in got if r[0] != r[2]] == [311]


@pytest.mark.parametrize("portion,block", [(1_000_000, 500), (3000, 40)])
def test_links_between_large_pages_of_one_template(spark, monkeypatch, portion, block):
    """Pages of one template that alone are too different; every thirtieth page has a copy, which is no closer to the smallest page."""
    monkeypatch.setattr(near, "PORTION_WORDS", portion)
    monkeypatch.setattr(near, "BLOCK_DOCUMENTS", block)
    rng = random.Random(8)
    template = " ".join(f"t{i}" for i in range(84))
    rows = []
    for i in range(300):
        own = [f"p{i}w{k}" for k in range(rng.randint(24, 40))]
        rows.append((i, f"{template} {' '.join(own)}", "en", "a", 1))
        if i % 30 == 7:
            rows.append((1000 + i, f"{template} {' '.join(own[:-12])} {' '.join(f'q{i}w{k}' for k in range(14))}", "en", "a", 1))
    got = near.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows))
    assert len({r["component_id"] for r in got}) == 300


def test_pages_that_share_a_template_but_cannot_be_linked_are_not_compared(spark, monkeypatch):
    """Half of each page is the template.  Parity bits tell that no two are linked, so the full sets are not fetched for that."""
    fetched, filter_of = [], near._filter_of
    monkeypatch.setattr(near, "_filter_of", lambda pairs: fetched.append(pairs.count()) or filter_of(pairs))
    template = " ".join(f"t{i}" for i in range(104))
    rows = [(i, template + "".join(f" p{i}w{k}" for k in range(100)), "en", "a", 1) for i in range(60)]
    got = near.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, got)) == [(i, 200, i) for i in range(60)]
    assert fetched == [0]


def test_parity_bits_allow_every_link():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 700).astype(np.uint64)
    sets = [np.unique(np.append(rng.choice(base[:n], int(n * 0.95), False), rng.integers(0, 2**63, n // 50).astype(np.uint64))) for n in (120, 130, 135, 500, 520, 700) for _ in range(5)]
    allowed = near.possible_links(np.array([len(s) for s in sets]), [near.parity(s) for s in sets])
    linked = np.array([[near.similar(a, b) for b in sets] for a in sets])
    assert linked.sum() > len(sets) and not (linked & ~allowed).any() and not allowed.all()


def test_sets_are_made_only_from_texts_to_verify(monkeypatch):
    texts = [f"{word} one two three four five six".encode() for word in "abcdef"]
    made, shingles = [], near.shingles
    monkeypatch.setattr(near, "shingles", lambda words: made.append(1) or shingles(words))
    wanted = np.zeros(near.FILTER_BITS // 64, np.uint64)
    wanted[(-7 % near.FILTER_BITS) >> 6] = 1 << (-7 % 64)
    rows = pa.record_batch([pa.array([5, -7, 6, 70, 7, 0]), pa.array(texts)], names=["label", "text"])
    (found,) = near._sets_of(wanted)(iter([rows]))
    assert len(made) == found.num_rows == 1
    assert found.column("hashes")[0].as_py() == shingles(word_hashes(texts[1])).tobytes()


def test_common_counts():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 90, n).astype(np.uint64)) for n in (1, 5, 40, 200, 30, 30)]
    assert near.common_counts(sets, width=7).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_sketches_bound_the_difference_from_below():
    rng = np.random.default_rng(3)
    for n in (5, 60, 130, 1000, 5000):
        a = rng.integers(0, 2**63, n).astype(np.uint64)
        b = np.unique(np.concatenate([a[n // 9 :], rng.integers(0, 2**63, n // 20).astype(np.uint64)]))
        assert near.parity_difference(near.parity(a), near.parity(b)) <= len(np.setxor1d(a, b))


def test_tables_without_words(spark):
    assert near.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    got = near.near_copies(spark.createDataFrame([(1, " "), (2, None), (3, "")], "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == {(1, 0, 1), (2, 0, 2), (3, 0, 3)}
