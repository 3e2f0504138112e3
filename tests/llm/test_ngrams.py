"""Counts against a plain computation, probabilities that sum to one, and better scores for held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from featurekiln.llm import ngrams
from tests.llm.texts import SCHEMA, odd_rows


def tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "</s>"]


def chain_text(rng, n):
    """Each word mostly decides the next one, so pairs tell more than words."""
    word, out = 0, []
    for _ in range(n):
        word = (word * 7 + rng.choice([1, 1, 1, 2, 5])) % 60
        out.append(f"W{word}")
    return " ".join(out)


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(7)
    train = odd_rows() + [(100 + i, chain_text(rng, rng.randint(1, 80)), "en", "a", 1) for i in range(200)]
    test = odd_rows() + [(900 + i, chain_text(rng, 50) + " never seen", "en", "a", 1) for i in range(30)]
    model = ngrams.train(spark.createDataFrame(train, SCHEMA).repartition(4))
    return train, test, model, ngrams.score(spark.createDataFrame(test, SCHEMA), model).collect()


def test_base_scores_match_a_plain_count(scored):
    train, test, model, got = scored
    counts = Counter(t for row in train for t in tokens(row[1]))
    total = sum(counts.values())
    assert (model.tokens, model.words) == (total, len(counts))
    for row, r in zip(test, got):
        own = tokens(row[1])
        assert (r.doc_id, r.n_tokens, r.n_known, r.train_tokens) == (row[0], len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own), abs_tol=1e-9)


def test_held_out_texts_score_better_than_by_words_alone(scored):
    got = [r for r in scored[3] if r.doc_id and r.doc_id >= 900]
    assert sum(r.score for r in got) > 0.8 * sum(r.base_score for r in got)


def test_probabilities_after_a_word_sum_to_one(scored):
    model = scored[2]
    numbers = np.arange(-1, model.words)
    lower = ngrams._word_chance(model, numbers)
    assert math.isclose(lower.sum(), 1.0, abs_tol=1e-6)
    for first in (3, model.words - 1, model.words):
        pairs = np.int64(first) << 32 | (numbers & 0xFFFFFFFF)
        order = np.argsort(pairs)
        assert math.isclose(ngrams._pair_chance(model, pairs[order], lower[order]).sum(), 1.0, abs_tol=1e-5)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = ngrams.train(empty)
    assert ngrams.score(empty, model).count() == 0
    assert ngrams.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first().base_score == 0.0
