"""Window counts and rates against a plain-Python count on random logs whose
timestamps crowd the window boundaries."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import pytest

from featurekiln.operators.features import compute_daily_features
from featurekiln.operators.window import window_activity_counts
from featurekiln.schemas import FAVORITE_LOG, PROPERTY_MASTER, PV_LOG, SEARCH_LOG

UTC = timezone.utc
AS_OF = date(2024, 1, 30)
KEYS = ["a", "A", "a ", "b", "c", "hot"]
ACTIONS = ["favorite", "inquiry", "Favorite", "inquiry ", "share", "お気に入り"]


def _instant(rng):
    edges = [datetime(2024, 1, 2, tzinfo=UTC), datetime(2024, 1, 30, tzinfo=UTC), datetime(2024, 1, 31, tzinfo=UTC)]
    edge = rng.choice(edges)
    return edge + timedelta(microseconds=rng.choice([-1, 0, 1, -86_400_000_000, 3_600_000_000, 10**11]))


def _key(rng):
    return "hot" if rng.random() < 0.35 else rng.choice(KEYS)


def _brute(search, pv, fav, start, until):
    def inside(ts):
        return ts >= start and (until is None or ts < until)

    out = {}
    for rows, kind in ((search, "impressions"), (pv, "page_views"), (fav, "action_rows")):
        for r in rows:
            if inside(r[-1]):
                counts = out.setdefault(r[1] if kind == "impressions" else r[0], {})
                counts[kind] = counts.get(kind, 0) + 1
                if kind == "action_rows":
                    for name, action in (("favorites", "favorite"), ("inquiries", "inquiry")):
                        counts[name] = counts.get(name, 0) + (1 if r[2] == action else 0)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_counts_and_rates_match_a_plain_count(spark, seed):
    rng = random.Random(seed)
    search = [("s", _key(rng), "q", 1, _instant(rng)) for _ in range(300)]
    pv = [(_key(rng), None, _instant(rng)) for _ in range(120)]
    fav = [(_key(rng), "u", rng.choice(ACTIONS), _instant(rng)) for _ in range(80)]
    frames = (
        spark.createDataFrame(search, SEARCH_LOG),
        spark.createDataFrame(pv, PV_LOG),
        spark.createDataFrame(fav, FAVORITE_LOG),
    )
    start = datetime(2024, 1, 2, tzinfo=UTC)
    for until in (None, datetime(2024, 1, 30, tzinfo=UTC)):
        expected = _brute(search, pv, fav, start, until)
        got = {r["property_id"]: r for r in window_activity_counts(*frames, AS_OF, 28, until).collect()}
        assert set(got) == set(expected)
        for key, counts in expected.items():
            for col in ("impressions", "page_views", "action_rows", "favorites", "inquiries"):
                assert got[key][col] == counts.get(col), (key, col)

    master = spark.createDataFrame([(k, 1, 1, 1, 1.0, "1K", "c", "w") for k in KEYS + ["quiet"]], PROPERTY_MASTER)
    expected = _brute(search, pv, fav, start, None)
    for r in compute_daily_features(master, *frames, AS_OF).collect():
        c = expected.get(r["property_id"], {})
        imp = c.get("impressions")

        def rate(num):
            return None if imp is None or num is None else num / imp

        want = (rate(c.get("page_views")), rate(c.get("favorites")), rate(c.get("inquiries")))
        assert (r["ctr"], r["fav_rate"], r["inquiry_rate"]) == want
        score = 0.4 * (want[0] or 0.0) + 0.2 * (want[1] or 0.0) + 0.2 * (want[2] or 0.0)
        assert r["popularity_score"] == score
