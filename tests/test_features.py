"""Feature values of the listing sample and the NULL, clock and window rules."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from featurekiln.functions.timeutil import business_date, local_date, utc_date
from featurekiln.operators.expand import expand_counts_to_events
from featurekiln.operators.features import compute_daily_features
from featurekiln.operators.window import window_activity_counts
from featurekiln.schemas import FAVORITE_LOG, PV_LOG, SEARCH_LOG
from tests.samples import EXPECTED, PRECOMPUTED, master_df, counts_df

UTC = timezone.utc
AS_OF = date(2024, 1, 30)
NOW = datetime(2024, 1, 30, 3, 0, tzinfo=UTC)


def _logs_from_made(made):
    search = made.where(F.col("log") == "search_log").select(*SEARCH_LOG.fieldNames())
    pv = made.where(F.col("log") == "pv_log").select(*PV_LOG.fieldNames())
    fav = made.where(F.col("log") == "favorite_log").select(*FAVORITE_LOG.fieldNames())
    return search, pv, fav


def _logs(spark, search=(), pv=(), fav=()):
    return (
        spark.createDataFrame(list(search), SEARCH_LOG),
        spark.createDataFrame(list(pv), PV_LOG),
        spark.createDataFrame(list(fav), FAVORITE_LOG),
    )


def _ts(*args):
    return datetime(*args, tzinfo=UTC)


def test_sample_counts_expand_to_log_rows(spark):
    made = expand_counts_to_events(counts_df(spark), NOW)
    per_log = {r["log"]: r["count"] for r in made.groupBy("log").count().collect()}
    assert per_log == {"search_log": 395, "pv_log": 92, "favorite_log": 75}
    actions = {r["action"]: r["count"] for r in made.where(F.col("log") == "favorite_log").groupBy("action").count().collect()}
    assert actions == {"favorite": 53, "inquiry": 22}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_sample_features_match_hand_derived_values(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        search, pv, fav = _logs_from_made(expand_counts_to_events(counts_df(spark), NOW))
        rows = compute_daily_features(master_df(spark), search, pv, fav, AS_OF).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(rows) == 6
    for r in rows:
        assert r["event_date"] == AS_OF
        assert r["feature_timestamp"] == datetime(2024, 1, 30, 0, 0)
        want = EXPECTED[r["property_id"]]
        got = (r["ctr"], r["fav_rate"], r["inquiry_rate"], r["popularity_score"])
        for g, w in zip(got, want):
            if w is None:
                assert g is None
            else:
                assert g == pytest.approx(w, rel=1e-12, abs=1e-12)


def test_window_start_is_inclusive_and_open_ended(spark):
    rows = [
        ("s1", "a", "q", 1, _ts(2024, 1, 1, 23, 59, 59, 999999)),
        ("s2", "a", "q", 1, _ts(2024, 1, 2)),
        ("s3", "a", "q", 1, _ts(2024, 2, 15)),
    ]
    search, pv, fav = _logs(spark, search=rows)
    open_ended = window_activity_counts(search, pv, fav, AS_OF).collect()
    assert open_ended[0]["impressions"] == 2
    bounded = window_activity_counts(search, pv, fav, AS_OF, until=_ts(2024, 1, 31)).collect()
    assert bounded[0]["impressions"] == 1


def test_business_date_turns_at_tokyo_midnight():
    assert business_date(_ts(2024, 1, 29, 14, 59, 59)) == date(2024, 1, 29)
    assert business_date(_ts(2024, 1, 29, 15, 0, 0)) == date(2024, 1, 30)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_calendar_helpers_ignore_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(_ts(2024, 1, 29, 14, 59, 59),), (_ts(2024, 1, 29, 15, 0),), (_ts(2024, 1, 1, 23, 59, 59, 999999),)],
            "ts timestamp",
        )
        got = df.select(utc_date(F.col("ts")).alias("u"), local_date(F.col("ts")).alias("t")).collect()
        assert [(r.u, r.t) for r in got] == [
            (date(2024, 1, 29), date(2024, 1, 29)),
            (date(2024, 1, 29), date(2024, 1, 30)),
            (date(2024, 1, 1), date(2024, 1, 2)),
        ]
        counts = window_activity_counts(
            *_logs(spark, search=[("s", "a", "q", 1, _ts(2024, 1, 2))], pv=[("a", None, _ts(2024, 1, 1, 23, 0))]),
            AS_OF,
        ).collect()
        assert counts == [counts[0]] and counts[0]["impressions"] == 1 and counts[0]["page_views"] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _single(spark, search=(), pv=(), fav=()):
    master = master_df(spark, [("k", 1, 1, 1, 1.0, "1K", "c", "w")])
    row = compute_daily_features(master, *_logs(spark, search, pv, fav), AS_OF).collect()[0]
    return row["ctr"], row["fav_rate"], row["inquiry_rate"], row["popularity_score"]


def _times(n):
    return [_ts(2024, 1, 20) + timedelta(minutes=i) for i in range(n)]


def test_null_is_not_zero(spark):
    imps = [("s", "k", "q", 1, t) for t in _times(10)]
    assert _single(spark, search=imps) == (None, None, None, 0.0)
    pv = [("k", "u", t) for t in _times(3)]
    fav = [("k", "u", "favorite", _ts(2024, 1, 20))]
    assert _single(spark, pv=pv, fav=fav) == (None, None, None, 0.0)
    share = [("k", "u", "share", _ts(2024, 1, 20))]
    assert _single(spark, search=imps, fav=share) == (None, 0.0, 0.0, 0.0)


def test_rates_are_not_capped(spark):
    imps = [("s", "k", "q", 1, t) for t in _times(2)]
    pv = [("k", "u", t) for t in _times(6)]
    ctr, fav_rate, inquiry_rate, score = _single(spark, search=imps, pv=pv)
    assert (ctr, fav_rate, inquiry_rate) == (3.0, None, None)
    assert score == pytest.approx(1.2)


def test_actions_match_exactly(spark):
    imps = [("s", "k", "q", 1, t) for t in _times(4)]
    fav = [("k", "u", a, _ts(2024, 1, 20)) for a in ["favorite", "Favorite", "inquiry ", "inquiry", "お気に入り"]]
    assert _single(spark, search=imps, fav=fav)[:3] == (None, 0.25, 0.25)


def test_repeated_master_keys_repeat_rows_and_unknown_log_keys_drop(spark):
    master = master_df(spark, [("k", 1, 1, 1, 1.0, "1K", "c", "w"), ("k", 2, 1, 1, 1.0, "1K", "c", "w")])
    search, pv, fav = _logs(spark, search=[("s", "k", "q", 1, _ts(2024, 1, 20)), ("s", "zz", "q", 1, _ts(2024, 1, 20))])
    rows = compute_daily_features(master, search, pv, fav, AS_OF).collect()
    assert sorted((r["property_id"], r["rent"]) for r in rows) == [("k", 1), ("k", 2)]


def test_precomputed_scores_are_kept(spark, store):
    from featurekiln.plans.jobs import load_feature_rows

    rows = spark.createDataFrame(
        [(k, 1, 1, 1, 1.0, c, f, i, s) for k, c, f, i, s in PRECOMPUTED],
        "property_id string, rent bigint, walk_min bigint, age_years bigint, area_m2 double, "
        "ctr double, fav_rate double, inquiry_rate double, popularity_score double",
    )
    stored = load_feature_rows(store, rows, AS_OF, NOW).collect()
    assert sorted((r["property_id"], r["popularity_score"]) for r in stored) == [(k, s) for k, *_, s in PRECOMPUTED]
    assert {r["feature_timestamp"] for r in stored} == {datetime(2024, 1, 30, 3, 0)}


def test_literal_rows_keep_types_and_order(spark):
    from featurekiln.schemas import PROPERTY_MASTER
    from featurekiln.sources.tables import literal_rows
    from tests.samples import MASTER_ROWS

    df = literal_rows(spark, MASTER_ROWS, PROPERTY_MASTER)
    assert df.dtypes == [(f.name, f.dataType.simpleString()) for f in PROPERTY_MASTER.fields]
    assert [tuple(r) for r in df.collect()] == MASTER_ROWS
    assert literal_rows(spark, [], PROPERTY_MASTER).count() == 0
