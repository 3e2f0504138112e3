"""Key lists, reply decoding, positions, snapshots of many days and comparisons."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timezone
from featurekiln.operators.compare import compare_online_offline, serving_view_changes
from featurekiln.operators.lookup import split_export_key_lists
from featurekiln.operators.replies import decode_feature_values, quarantined_replies, widen_lookup_responses
from featurekiln.schemas import EXPORT_REQUESTS, FETCH_RESPONSES, PROPERTY_FEATURES_DAILY

UTC = timezone.utc
DAY = date(2025, 4, 14)


def _requests(spark, rows):
    return spark.createDataFrame(rows, EXPORT_REQUESTS)


def test_key_lists_strip_every_kind_of_space(spark):
    at = datetime(2025, 4, 14, 1, tzinfo=UTC)
    reqs = _requests(spark, [
        (1, at, "online", " fir, ,ash,fir", None),
        (2, at, "online", "　a　b　,\tc\n,,", None),
        (3, at, "online", ",", None),
        (4, at, "online", None, None),
        (5, at, "online", " \t　", None),
    ])
    got = sorted(tuple(r) for r in split_export_key_lists(reqs).collect())
    assert got == [(1, 1, "fir"), (1, 2, "ash"), (1, 3, "fir"), (2, 1, "a　b"), (2, 2, "c")]


def _reply(*entries):
    return json.dumps({"keyValues": {"features": [{"name": n, "value": v} for n, v in entries]}})


def _responses(spark, bodies):
    at = datetime(2025, 4, 14, 1, tzinfo=UTC)
    return spark.createDataFrame(
        [(i, 7, f"k{i}", at, status, body) for i, (status, body) in enumerate(bodies)], FETCH_RESPONSES
    )


def test_replies_decode_widen_and_quarantine(spark):
    # Reply bodies made up for the test, including broken ones.
    bodies = [
        (200, _reply(("rent", {"int64Value": "100"}), ("other", {"int64Value": "1"}), ("rent", {"int64Value": "7"}))),
        (200, _reply(("ctr", {"doubleValue": 0.05}), ("ctr", {}))),
        (200, "{}"),
        (200, '{"keyValues": {"features": [{"name": "rent"'),
        (200, _reply(("rent", {"int64Value": "1", "doubleValue": 1.0}))),
        (200, None),
        (404, '{"error": {"code": 404}}'),
        (200, _reply(("area_m2", {"doubleValue": 35.0}), ("walk_min", {"int64Value": "5"}))),
    ]
    responses = _responses(spark, bodies)
    wide = {r["response_id"]: r for r in widen_lookup_responses(responses).collect()}
    assert sorted(wide) == [0, 1, 2, 7]
    assert wide[0]["rent"] == 7 and wide[0]["ctr"] is None
    assert wide[1]["ctr"] is None
    assert all(wide[2][c] is None for c in ["rent", "walk_min", "age_years", "area_m2", "ctr", "fav_rate", "inquiry_rate"])
    assert (wide[7]["area_m2"], wide[7]["walk_min"]) == (35.0, 5)
    reasons = {r["response_id"]: r["reason"] for r in quarantined_replies(responses).collect()}
    assert reasons == {3: "invalid_json", 4: "multiple_value_tags", 5: "null_body"}
    entries = sorted(tuple(r) for r in decode_feature_values(responses).collect())
    assert entries[:3] == [(0, 1, "rent", 100, None), (0, 2, "other", 1, None), (0, 3, "rent", 7, None)]
    assert (1, 2, "ctr", None, None) in entries


def _features(spark, rows):
    return spark.createDataFrame(rows, PROPERTY_FEATURES_DAILY)


def _frow(day, key, rent=1, ctr=0.5):
    return (day, None, key, rent, 1, 1, 1.0, ctr, None, None, 0.2)


def test_snapshot_changes_and_export_comparison(spark):
    d1, d2 = date(2025, 4, 13), date(2025, 4, 14)
    features = _features(spark, [
        _frow(d1, "same"), _frow(d2, "same"),
        _frow(d1, "gone"),
        _frow(d2, "new"),
        _frow(d1, "moved", ctr=None), _frow(d2, "moved", ctr=0.5),
        _frow(d2, "twice"), _frow(d2, "twice"),
    ])
    changes = sorted(tuple(r) for r in serving_view_changes(features, d1, d2).collect())
    assert changes == [("gone", "removed"), ("moved", "changed"), ("new", "added")]
    assert [tuple(r) for r in compare_online_offline(features, d2).collect()] == [("twice", 2, 0)]
    assert serving_view_changes(features, d1, date(2025, 4, 12)).count() == 3


def test_decode_job_quarantines_with_reasons(spark, store):
    from featurekiln.plans.jobs import decode_replies_job

    # Reply bodies made up for the test, one of them cut off mid-text.
    responses = _responses(spark, [(200, _reply(("rent", {"int64Value": "5"}))), (200, '{"keyValues": '), (500, None)])
    entries = decode_replies_job(store, responses)
    assert [tuple(r) for r in entries.collect()] == [(0, 1, "rent", 5, None)]
    quarantine = spark.read.parquet(store.quarantine("fetch_responses")).collect()
    assert [(r["response_id"], r["reason"]) for r in quarantine] == [(1, "invalid_json")]
