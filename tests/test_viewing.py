"""Listings viewed together, against a comparison of all views of each user."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from featurekiln.operators import viewing
from featurekiln.schemas import PV_LOG
from tests.samples import master_df

START = datetime(2024, 1, 2, tzinfo=timezone.utc)
AS_OF = date(2024, 1, 30)


def _log():
    """A small log with a user who views everything, unknown users, repeats and views exactly 30 minutes apart."""
    rng = random.Random(3)
    at = lambda minutes: START + timedelta(minutes=minutes)
    rows = [(f"k{rng.randrange(12)}", rng.choice(["u1", "u2", "u3", None]), at(rng.randrange(0, 3000))) for _ in range(300)]
    rows += [(f"k{i % 40}", "crawler", at(i % 90)) for i in range(400)]
    rows += [("edge1", "e", at(7)), ("edge2", "e", at(37)), ("edge3", "e", at(67) + timedelta(microseconds=1))]
    rows += [("old1", "u1", START - timedelta(microseconds=1)), ("old2", "u1", START - timedelta(minutes=1))]
    return rows + rows[:20]


def _pairs(rows):
    users = defaultdict(set)
    for a, u, s in rows:
        for b, v, t in rows:
            if u is not None and u == v and a != b and min(s, t) >= START and abs(s - t) <= timedelta(minutes=30):
                users[a, b].add(u)
    return {pair: len(found) for pair, found in users.items()}


@pytest.mark.parametrize("split", [1_000, 4])
def test_co_viewed_listings_equal_a_plain_search(spark, monkeypatch, split):
    monkeypatch.setattr(viewing, "SPLIT_LISTINGS", split)
    rows, expected = _log(), []
    pairs = _pairs(rows)
    for listing in {a for a, _ in pairs}:
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == listing)[:5]
        expected += [(listing, i + 1, b, -n) for i, (n, b) in enumerate(best)]
    got = viewing.co_viewed_listings(spark.createDataFrame(rows, PV_LOG), AS_OF, k=5)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert pairs["edge1", "edge2"] == 1 and ("edge2", "edge3") not in pairs


def test_a_busy_users_slice_is_dealt_to_many_parts(spark, monkeypatch):
    monkeypatch.setattr(viewing, "SPLIT_LISTINGS", 4)
    slices = viewing._slices(spark.createDataFrame(_log(), PV_LOG).where("user_id = 'crawler'"), 30)
    assert slices.agg(F.min("parts")).first()[0] >= 7


def test_recommendations_are_unseen_listings_of_the_master(spark):
    """Worked by hand: u1 saw ash, which others saw with elm (2 users), fir (1) and a listing that is gone (2)."""
    at = START + timedelta(hours=5)
    seen = {"u1": ["ash"], "u2": ["ash", "elm", "gone"], "u3": ["ash", "elm", "gone"], "u4": ["ash", "fir"]}
    pv = spark.createDataFrame([(k, u, at) for u, keys in seen.items() for k in keys], PV_LOG)
    got = viewing.recommend_listings(pv, master_df(spark), AS_OF).orderBy("user_id", "position").collect()
    assert [tuple(r) for r in got] == [
        ("u1", 1, "elm", 2), ("u1", 2, "fir", 1), ("u2", 1, "fir", 1), ("u3", 1, "fir", 1), ("u4", 1, "elm", 2),
    ]
