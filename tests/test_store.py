"""Writes through the store: day replacement, reloads, snapshots, exports and backfill."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from featurekiln.plans import jobs
from featurekiln.schemas import FAVORITE_LOG, PROPERTY_FEATURES_DAILY, PV_LOG, SEARCH_LOG
from featurekiln.sources.csvexport import EmptyExport
from featurekiln.sources.daily import read_daily, write_daily_table
from featurekiln.sources.snapshot import read_snapshot
from featurekiln.sources.tables import RequiredValueMissing
from tests.samples import master_df

UTC = timezone.utc
DAY = date(2024, 1, 30)
OTHER = date(2024, 1, 29)
NOW = datetime(2024, 1, 30, 3, 0, tzinfo=UTC)


def _feature_rows(spark, rows):
    return spark.createDataFrame(rows, PROPERTY_FEATURES_DAILY)


def _row(day, key, rent=1, ctr=0.1):
    return (day, datetime(2024, 1, 1, tzinfo=UTC), key, rent, 1, 1, 1.0, ctr, None, 0.0, 0.04)


def _activity(spark, master_rows=None):
    ts = datetime(2024, 1, 20, tzinfo=UTC)
    search = spark.createDataFrame([("s", "ash", "q", 1, ts)] * 4, SEARCH_LOG)
    pv = spark.createDataFrame([("ash", "u", ts)], PV_LOG)
    fav = spark.createDataFrame([("ash", "u", "favorite", ts)], FAVORITE_LOG)
    master = master_df(spark) if master_rows is None else master_df(spark, master_rows)
    return jobs.Activity(master, search, pv, fav)


def _seed(spark, store):
    write_daily_table(_feature_rows(spark, [_row(OTHER, "ash"), _row(DAY, "old")]), store.features)


def test_build_replaces_only_its_day_and_reruns_cleanly(spark, store):
    _seed(spark, store)
    for _ in range(2):
        jobs.build_daily_features(store, _activity(spark), DAY, NOW)
    stored = read_daily(spark, store.features)
    assert stored.where(F.col("event_date") == F.lit(DAY)).count() == 6
    assert stored.where(F.col("property_id") == "old").count() == 0
    assert stored.where(F.col("event_date") == F.lit(OTHER)).count() == 1


def test_empty_build_clears_the_day(spark, store):
    _seed(spark, store)
    empty = master_df(spark, [])
    assert jobs.build_daily_features(store, _activity(spark, []), DAY, NOW).count() == 0
    assert empty.count() == 0
    assert read_daily(spark, store.features).where(F.col("event_date") == F.lit(OTHER)).count() == 1


def test_null_key_rejects_the_write_and_keeps_the_old_day(spark, store):
    _seed(spark, store)
    bad = _feature_rows(spark, [_row(DAY, "x")]).withColumn("property_id", F.lit(None).cast("string"))
    with pytest.raises(PySparkException):
        jobs.load_feature_rows(store, bad.drop("event_date", "feature_timestamp"), DAY, NOW)
    kept = read_daily(spark, store.features).where(F.col("event_date") == F.lit(DAY)).collect()
    assert [r["property_id"] for r in kept] == ["old"]


def test_snapshot_rejects_repeated_keys_and_failed_sync_keeps_old(spark, store):
    write_daily_table(
        _feature_rows(spark, [_row(DAY, "a"), _row(DAY, "b"), _row(DAY, "b", rent=2), _row(OTHER, "c")]), store.features
    )
    result = jobs.sync_online_snapshot(store, DAY, NOW)
    assert sorted(r["property_id"] for r in result.rows.collect()) == ["a"]
    assert [(r["property_id"], r["rows"]) for r in result.rejected.collect()] == [("b", 2)]
    broken = read_daily(spark, store.features).withColumn(
        "rent", F.when(F.col("property_id") == "a", F.raise_error(F.lit("disk full"))).otherwise(F.col("rent"))
    )
    with pytest.raises(Exception):
        jobs.sync_online_snapshot(store, DAY, NOW, features=broken)
    assert [r["property_id"] for r in read_snapshot(spark, store.snapshots, DAY).collect()] == ["a"]


def test_snapshot_of_an_empty_day_is_empty(spark, store):
    _seed(spark, store)
    assert jobs.sync_online_snapshot(store, date(2024, 2, 2), NOW).rows.count() == 0


def test_csv_export_round_trips_values(spark, store):
    # Keys and values made up to exercise quoting, NULLs and small doubles.
    rows = [_row(DAY, 'a"b,c', ctr=0.0005), _row(DAY, "  spaced ", ctr=None), _row(DAY, "改行\nkey", ctr=1e-300)]
    write_daily_table(_feature_rows(spark, rows), store.features)
    result = jobs.export_offline(store, DAY, "/exports/")
    assert result.path.endswith("/exports/property_features_20240130.csv")
    assert result.rows_written == result.rows_read == 3
    back = sorted(tuple(r) for r in result.frame.collect())
    view = sorted(tuple(r) for r in read_daily(spark, store.features).select(*result.frame.columns).collect())
    assert back == view
    again = jobs.export_offline(store, DAY, "exports")
    assert again.rows_read == 3


def test_export_of_an_empty_day_fails_before_writing(spark, store):
    _seed(spark, store)
    with pytest.raises(EmptyExport):
        jobs.export_offline(store, date(2024, 2, 2))
    assert not os.path.exists(f"{store.exports}/exports/property_features_20240202.csv")


def test_online_export_keeps_request_order_and_repeats(spark, store):
    write_daily_table(_feature_rows(spark, [_row(DAY, "ash"), _row(DAY, "fir")]), store.features)
    jobs.sync_online_snapshot(store, DAY, NOW)
    out = jobs.export_online(store, " fir, ,ash,p999,fir", DAY)
    assert [(r["position"], r["property_id"]) for r in out.rows.orderBy("position").collect()] == [
        (1, "fir"), (2, "ash"), (4, "fir")
    ]
    assert [(r["position"], r["property_id"]) for r in out.skipped.collect()] == [(3, "p999")]
    assert out.export.rows_written == out.export.rows_read == 3
    default = jobs.export_online(store, " \t", DAY)
    assert [r["property_id"] for r in default.rows.orderBy("position").collect()] == ["ash", "fir"]
    with pytest.raises(EmptyExport):
        jobs.export_online(store, ",", DAY)


def test_daily_refresh_chains_build_sync_export(spark, store):
    _seed(spark, store)
    result = jobs.daily_refresh(store, _activity(spark), DAY, NOW)
    assert result.rows_read == 6
    assert read_snapshot(spark, store.snapshots, DAY).count() == 6
    with pytest.raises(EmptyExport):
        jobs.daily_refresh(store, _activity(spark, []), DAY, NOW)
    assert read_daily(spark, store.features).where(F.col("event_date") == F.lit(DAY)).count() == 0


def test_backfill_resumes_and_equals_an_uninterrupted_run(spark, tmp_path, monkeypatch):
    from featurekiln.plans.store import FeatureStore

    first, last = date(2024, 1, 20), date(2024, 1, 25)
    whole = FeatureStore(str(tmp_path / "whole"))
    resumed = FeatureStore(str(tmp_path / "resumed"))
    for s in (whole, resumed):
        write_daily_table(_feature_rows(spark, [_row(date(2024, 1, 1), "kept")]), s.features)
    expected = sorted(tuple(r) for r in jobs.backfill_daily_features(whole, _activity(spark), first, last).collect())
    publish, published = jobs.publish_day, []

    def stops_at_the_third_day(spark, table, version, day):
        if len(published) == 2:
            raise OSError("stopped for the test")
        published.append(day)
        publish(spark, table, version, day)

    monkeypatch.setattr(jobs, "publish_day", stops_at_the_third_day)
    with pytest.raises(OSError):
        jobs.backfill_daily_features(resumed, _activity(spark), first, last)
    monkeypatch.setattr(jobs, "publish_day", lambda spark, table, version, day: (published.append(day), publish(spark, table, version, day)))
    got = sorted(tuple(r) for r in jobs.backfill_daily_features(resumed, _activity(spark), first, last).collect())
    assert published == [date(2024, 1, d) for d in range(20, 26)]
    assert got == expected and len(got) == 6 * 6
    assert read_daily(spark, resumed.features).where(F.col("property_id") == "kept").count() == 1
    early = [r for r in got if r[0] < date(2024, 1, 20)]
    assert early == []
    day20 = [r for r in got if r[0] == date(2024, 1, 20) and r[2] == "ash"][0]
    assert day20[7] == 0.25


def test_ingest_splits_by_utc_day_and_rejects_nulls(spark, store):
    rows = [
        ("p1", "u", datetime(2024, 1, 1, 23, 59, 59, 999999, tzinfo=UTC)),
        ("p1", "u", datetime(2024, 1, 2, 0, 0, tzinfo=UTC)),
        ("p1", "u", datetime(2024, 1, 2, 0, 0, tzinfo=UTC)),
    ]
    stored = jobs.ingest_log(store, "pv_log", spark.createDataFrame(rows, PV_LOG)).collect()
    assert sorted(str(r["log_date"]) for r in stored) == ["2024-01-01", "2024-01-02", "2024-01-02"]
    folders = sorted(f for f in os.listdir(store.log("pv_log")) if f.startswith("log_date="))
    assert folders == ["log_date=2024-01-01", "log_date=2024-01-02"]
    bad = spark.createDataFrame([(None, "u", datetime(2024, 1, 1, tzinfo=UTC))], "property_id string, user_id string, timestamp timestamp")
    with pytest.raises(RequiredValueMissing):
        jobs.ingest_log(store, "pv_log", bad)
    assert store.read_log(spark, "pv_log").count() == 3


def test_master_reload_replaces_rows_or_keeps_old_on_null_key(spark, store):
    assert jobs.reload_property_master(store, master_df(spark)).count() == 6
    assert jobs.reload_property_master(store, master_df(spark)).count() == 6
    bad = spark.createDataFrame([(None, 1, 1, 1, 1.0, "1K", "c", "w")], "property_id string, rent bigint, walk_min bigint, age_years bigint, area_m2 double, layout string, city string, ward string")
    with pytest.raises(RequiredValueMissing):
        jobs.reload_property_master(store, bad)
    assert store.read_master(spark).count() == 6


def test_serving_view_is_today_only(spark, store):
    from featurekiln.operators.lookup import serving_view

    write_daily_table(_feature_rows(spark, [_row(OTHER, "only_yesterday"), _row(DAY, "today")]), store.features)
    view = serving_view(read_daily(spark, store.features), DAY)
    assert [r["property_id"] for r in view.collect()] == ["today"]
    assert view.columns == ["property_id", "rent", "walk_min", "age_years", "area_m2", "ctr", "fav_rate", "inquiry_rate"]


def test_export_file_is_named_by_the_business_date(spark, store):
    write_daily_table(_feature_rows(spark, [_row(DAY, "ash")]), store.features)
    late_evening_utc = datetime(2024, 1, 29, 16, 0, tzinfo=UTC)
    result = jobs.export_offline(store, now=late_evening_utc)
    assert result.path.endswith("exports/property_features_20240130.csv")


def test_online_export_equals_offline_export_after_a_sync(spark, store):
    rows = [_row(DAY, k, rent=i, ctr=i / 7 if i % 3 else None) for i, k in enumerate(["b", "a", "d", "c", "e"])]
    write_daily_table(_feature_rows(spark, rows), store.features)
    offline = jobs.export_offline(store, DAY)
    jobs.sync_online_snapshot(store, DAY, NOW)
    online = jobs.export_online(store, None, DAY, prefix="online")
    assert sorted(tuple(r) for r in online.export.frame.collect()) == sorted(tuple(r) for r in offline.frame.collect())
    assert [r["property_id"] for r in online.rows.orderBy("position").collect()] == ["a", "b", "c", "d", "e"]


def test_expanding_and_recounting_returns_the_positive_counts(spark, data_root):
    from featurekiln.operators.expand import KIND_LOGS, expand_counts_to_events
    from featurekiln.plans.catalog import read_table

    counts = read_table(spark, f"{data_root}/odd", "activity_counts")
    made = expand_counts_to_events(counts, NOW, chunk_size=7)
    kind = F.coalesce(F.col("action"), F.when(F.col("log") == "search_log", "impression").otherwise("page_view"))
    recount = {(r[0], r[1]): r[2] for r in made.groupBy("property_id", kind.alias("kind")).count().collect()}
    expected = {}
    for r in counts.collect():
        if r["kind"] in KIND_LOGS and r["event_count"] is not None and r["event_count"] > 0:
            key = (r["property_id"], r["kind"])
            expected[key] = expected.get(key, 0) + r["event_count"]
    assert recount == expected


def test_single_file_export_keeps_key_order(spark, store):
    keys = [f"k{i:03d}" for i in (5, 1, 9, 3, 7, 2, 8, 0, 6, 4)]
    write_daily_table(_feature_rows(spark, [_row(DAY, k) for k in keys]), store.features)
    result = jobs.export_offline(store, DAY, single_file=True)
    parts = [f for f in os.listdir(result.path) if f.startswith("part-") and f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(result.path, parts[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "property_id,rent,walk_min,age_years,area_m2,ctr,fav_rate,inquiry_rate"
    assert [line.split(",")[0] for line in lines[1:]] == sorted(keys)


def test_build_from_daily_counts_equals_the_raw_build(spark, tmp_path):
    from featurekiln.plans.store import FeatureStore

    store = FeatureStore(str(tmp_path / "incremental"))
    base = datetime(2024, 1, 20, tzinfo=UTC)
    # Rows made up for the test: repeats, an unknown key, a stale row, a
    # future-dated row and rows on both sides of a UTC midnight.
    search_rows = [("s", "ash", "q", 1, base)] * 3 + [
        ("s", "elm", "q", 1, datetime(2024, 1, 1, 23, 59, 59, 999999, tzinfo=UTC)),
        ("s", "elm", "q", 1, datetime(2024, 1, 2, 0, 0, tzinfo=UTC)),
        ("s", "zz", "q", 1, base),
        ("s", "fir", "q", 1, datetime(2024, 3, 1, tzinfo=UTC)),
    ]
    pv_rows = [("ash", "u", base), ("elm", None, datetime(2024, 1, 2, 5, tzinfo=UTC)), ("fir", "u", base)]
    fav_rows = [("ash", "u", "favorite", base), ("ash", "u", "Favorite", base), ("fir", "u", "share", base)]
    activity = jobs.Activity(
        master_df(spark),
        spark.createDataFrame(search_rows, SEARCH_LOG),
        spark.createDataFrame(pv_rows, PV_LOG),
        spark.createDataFrame(fav_rows, FAVORITE_LOG),
    )
    for name, df in (("search_log", activity.search), ("pv_log", activity.pv), ("favorite_log", activity.fav)):
        jobs.ingest_log(store, name, df)
    jobs.reload_property_master(store, activity.master)
    jobs.refresh_daily_activity(store)
    from_counts = jobs.build_daily_features_from_counts(store, as_of=DAY, now=NOW)
    got = sorted(tuple(r) for r in from_counts.collect())
    raw = sorted(tuple(r) for r in jobs.build_daily_features(FeatureStore(str(tmp_path / "raw")), activity, DAY, NOW).collect())
    assert got == raw and len(got) == 6
    refreshed = jobs.refresh_daily_activity(store, [date(2024, 1, 2)])
    day2 = [tuple(r) for r in refreshed.where(F.col("log_date") == F.lit(date(2024, 1, 2))).collect()]
    assert day2 == [("elm", date(2024, 1, 2), 1, 1, None, None, None)]


def test_export_prefixes_are_cleaned_and_contained(store):
    from featurekiln.sources.csvexport import export_file_name, export_path

    assert export_file_name(None, DAY) == "exports/property_features_20240130.csv"
    assert export_file_name("//a/b//", DAY) == "a/b/property_features_20240130.csv"
    assert export_file_name("", DAY) == "/property_features_20240130.csv"
    assert export_path("/warehouse/x", "", DAY) == "/warehouse/x/property_features_20240130.csv"
    assert export_path("/warehouse/x", "出力", DAY) == "/warehouse/x/出力/property_features_20240130.csv"
    with pytest.raises(ValueError):
        export_path("/warehouse/x", "../../etc", DAY)


def test_later_sync_wins_even_with_the_same_business_clock(spark, store):
    write_daily_table(_feature_rows(spark, [_row(DAY, "a")]), store.features)
    jobs.sync_online_snapshot(store, DAY, NOW)
    write_daily_table(_feature_rows(spark, [_row(DAY, "a"), _row(DAY, "b")]), store.features)
    for _ in range(3):
        jobs.sync_online_snapshot(store, DAY, NOW)
    assert sorted(r["property_id"] for r in read_snapshot(spark, store.snapshots, DAY).collect()) == ["a", "b"]


def test_a_finished_backfill_is_built_afresh(spark, store):
    day = date(2024, 1, 20)
    before = {r["property_id"]: r["ctr"] for r in jobs.backfill_daily_features(store, _activity(spark), day, day).collect()}
    changed = _activity(spark)
    changed = jobs.Activity(changed.master, changed.search.union(changed.search), changed.pv, changed.fav)
    after = {r["property_id"]: r["ctr"] for r in jobs.backfill_daily_features(store, changed, day, day).collect()}
    assert before["ash"] == 2 * after["ash"] == 0.25


def test_a_day_stays_readable_while_it_is_replaced(spark, store, monkeypatch):
    """A replacement stopped between its write and its publishing leaves the old day; readers that
    started before a finished one still read the rows they saw."""
    from featurekiln.sources import daily

    keys = lambda rows: [r["property_id"] for r in rows.collect()]
    write_daily_table(_feature_rows(spark, [_row(DAY, "old"), _row(OTHER, "other")]), store.features)
    new = _feature_rows(spark, [_row(DAY, "new")])
    with monkeypatch.context() as patched:
        patched.setattr(daily, "create_marker", lambda *_: (_ for _ in ()).throw(OSError("stopped for the test")))
        with pytest.raises(OSError):
            daily.replace_day_partition(new, store.features, DAY)
    before = read_daily(spark, store.features).where(F.col("event_date") == F.lit(DAY))
    assert keys(before) == ["old"] and len(daily.superseded_folders(spark, store.features)) == 1
    daily.replace_day_partition(new, store.features, DAY)
    assert keys(before) == ["old"]
    assert sorted(keys(read_daily(spark, store.features))) == ["new", "other"]
    assert len(daily.superseded_folders(spark, store.features)) == 2
    daily.replace_day_partition(new.where("false"), store.features, DAY)
    assert keys(read_daily(spark, store.features)) == ["other"]
    assert daily.published_days(spark, store.features) == [OTHER]


def test_reload_drops_old_days_whatever_the_session_sets(spark, store):
    at = lambda d: datetime(2024, 1, d, 5, tzinfo=UTC)
    jobs.ingest_log(store, "pv_log", spark.createDataFrame([("ash", "u", at(1)), ("ash", "u", at(2))], PV_LOG))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        assert jobs.ingest_log(store, "pv_log", spark.createDataFrame([("ash", "u", at(2))], PV_LOG)).count() == 1
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_snapshot_records_how_many_rows_it_has(spark, store):
    write_daily_table(_feature_rows(spark, [_row(DAY, f"k{i:03}") for i in range(40)]), store.features)
    synced = jobs.sync_online_snapshot(store, DAY, NOW)
    assert synced.version.rows == synced.rows.count() == 40


@pytest.mark.parametrize("body", ['{"keyValues":{}} more', '{"keyValues":{}}}', "{'keyValues':{}}", "[1]", "null", "", '{"keyValues":{"fea', '{},"a":1', "{},{}", '{}],"a":[1', '{"a":NaN}'])
def test_replies_that_are_not_one_json_object_are_quarantined(spark, body):
    from featurekiln.operators.replies import quarantined_replies

    rows = spark.createDataFrame([(1, "ash", 200, body), (2, "ash", 200, "{}")], "response_id long, property_id string, status int, body string")
    assert [tuple(r) for r in quarantined_replies(rows).collect()] == [(1, "invalid_json")]
