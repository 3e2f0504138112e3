"""Moving distributions, demand by ward and learned weights, worked by hand or by plain search."""

from __future__ import annotations

from datetime import date, datetime, timezone

import numpy as np
import pytest

from featurekiln.operators import drift, listings, weights
from featurekiln.plans import catalog, jobs
from featurekiln.schemas import PROPERTY_FEATURES_DAILY, PROPERTY_MASTER, SEARCH_LOG

NAN = float("nan")


def _stored(spark, days):
    """Feature rows that hold a value of area_m2 and nothing else."""
    names = PROPERTY_FEATURES_DAILY.fieldNames()
    rows = [{"event_date": date(2024, 1, day), "property_id": f"p{i}", "area_m2": v} for day, values in days.items() for i, v in enumerate(values)]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], PROPERTY_FEATURES_DAILY)


def test_drift_of_one_feature(spark):
    days = {1: [1.0, 2.0, 3.0, 4.0], 2: [4.0, 3.0, 2.0, 1.0, None], 5: [3.0, 4.0, 5.0, NAN], 6: [None], 7: [0.0], 8: [-0.0, -0.0], 9: [NAN]}
    rows = drift.feature_drift(_stored(spark, days)).collect()
    assert len(rows) == 7 * len(days)
    area = {r["event_date"].day: (r["rows"], r["nulls"], r["previous_date"] and r["previous_date"].day, r["distance"]) for r in rows if r["feature"] == "area_m2"}
    assert area == {
        1: (4, 0, None, None), 2: (5, 1, 1, 0.0), 5: (4, 0, 2, 0.5), 6: (1, 1, 5, None), 7: (1, 0, 6, None), 8: (2, 0, 7, 0.0), 9: (1, 0, 8, 1.0),
    }
    assert {(r["nulls"], r["distance"]) for r in rows if r["feature"] == "rent"} == {(len(v), None) for v in days.values()}
    twice = drift.feature_drift(_stored(spark, days | {5: days[5] * 2}))
    assert sorted((r["event_date"], r["distance"]) for r in twice.where("feature = 'area_m2' and distance is not null").collect()) == sorted(
        (r["event_date"], r["distance"]) for r in rows if r["distance"] is not None
    )
    assert drift.feature_drift(_stored(spark, {})).count() == 0


def test_demand_by_ward(spark):
    listed = [("a", " Kita-ku\t"), ("a", "kita-KU"), ("b", "KITA-KU"), ("c", "\u3000緑区"), ("d", None), ("e", " "), ("f", "東緑区")]
    names = PROPERTY_MASTER.fieldNames()
    master = spark.createDataFrame([tuple({"property_id": k, "ward": w}.get(c) for c in names) for k, w in listed], PROPERTY_MASTER)
    inside, before = datetime(2024, 1, 2, tzinfo=timezone.utc), datetime(2024, 1, 1, 23, 59, 59, tzinfo=timezone.utc)
    queries = [
        ("s1", "cheap KITA-KU 2LDK", inside), ("s1", "kita-ku", inside), ("s2", "x東緑区", inside), ("s3", "緑", inside),
        ("s4", "", inside), ("s5", None, inside), (None, "緑区", inside), ("s6", "緑区", before), ("s7", "緑区 kita-ku", inside),
    ]
    search = spark.createDataFrame([(s, "p", q, 1, at) for s, q, at in queries], SEARCH_LOG)
    demand = lambda master: {tuple(r) for r in listings.ward_demand(search, master, date(2024, 1, 30)).collect()}
    assert demand(master) == {("kita-ku", 2, 2, 1.0), ("緑区", 2, 1, 2.0), ("東緑区", 1, 1, 1.0)}
    assert demand(master.where("false")) == set()


def _plain_fit(x, y, penalty):
    """Gradient descent on scaled columns, far simpler and slower than the library's steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w, shrink = np.zeros(4), np.array([0, penalty, penalty, penalty])
    rate = 1 / (np.linalg.norm(x, 2) ** 2 / len(x) / 4 + penalty)
    momentum = w
    for k in range(200_000):
        p = 1 / (1 + np.exp(-(x @ momentum)))
        new = momentum - rate * (x.T @ (p - y) / len(x) + shrink * momentum)
        if np.abs(new - momentum).max() < 1e-13:
            break
        momentum, w = new + 0.99 * (new - w), new
    return w


def test_weights_reach_the_minimum(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.gamma(1.0, [0.5, 0.2, 0.1], (500, 3)), 2)
    y = (rng.random(500) < 1 / (1 + np.exp(2 - 3 * x[:, 0]))).astype(int)
    examples = spark.createDataFrame([(*map(float, a), int(b)) for a, b in zip(x, y)], "ctr double, fav_rate double, inquiry_rate double, inquired int")
    got = {r["term"]: r["weight"] for r in weights.fit_weights(examples, 0.01).collect()}
    assert list(got) == ["intercept", "ctr", "fav_rate", "inquiry_rate"]
    fitted = np.array(list(got.values()))
    assert np.allclose(fitted, _plain_fit(x, y, 0.01), atol=1e-6)
    assert abs((1 / (1 + np.exp(-(fitted[0] + x @ fitted[1:])))).mean() - y.mean()) < 1e-9
    for same in (examples.where("inquired = 1"), examples.where("false")):
        with pytest.raises(ValueError):
            weights.fit_weights(same)


def test_examples_follow_the_inquiries_after_the_day(spark, data_root):
    activity = catalog.activity_tables(spark, f"{data_root}/odd")
    day = catalog.FIT_DAY
    rows = jobs.backfill_rows(activity, [day])
    examples = weights.inquiry_examples(rows, activity.fav, day)
    later = {r["property_id"] for r in activity.fav.collect() if r["action"] == "inquiry" and 1 <= (r["timestamp"].astimezone(timezone.utc).date() - day).days <= 7}
    assert examples.count() == rows.count()
    assert examples.where("inquired = 1").count() == sum(r["property_id"] in later for r in rows.collect())
