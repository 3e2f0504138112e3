"""Care of stored feature days: repair, verification, last known values; and features of users."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from featurekiln.operators.known import latest_known_features
from featurekiln.plans import jobs
from featurekiln.schemas import FAVORITE_LOG, PROPERTY_FEATURES_DAILY, PV_LOG, SEARCH_LOG
from featurekiln.sources.daily import read_daily, replace_day_partition, superseded_folders, write_daily_table
from tests.samples import master_df

UTC = timezone.utc
D1, D2, D3, D4 = (date(2024, 1, d) for d in (27, 28, 29, 30))
EARLY, LATE = datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 1, 2, tzinfo=UTC)


def _row(day, key, rent=1, at=EARLY, ctr=0.5, score=0.2):
    return (day, at, key, rent, 1, 1, 1.0, ctr, None, 0.0, score)


def _features(spark, rows):
    return spark.createDataFrame(rows, PROPERTY_FEATURES_DAILY)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repair_settles_or_quarantines_every_repeated_listing_day(spark, store):
    rows = [
        _row(D1, "once"),
        _row(D2, "copied"), _row(D2, "copied"),
        _row(D2, "newer", 1, EARLY), _row(D2, "newer", 2, LATE), _row(D2, "newer", 3, None),
        _row(D2, "unclear", 1, LATE), _row(D2, "unclear", 2, LATE), _row(D2, "unclear", 9, EARLY),
        _row(D2, "zeros", 1, None, 0.0), _row(D2, "zeros", 1, None, -0.0),
        _row(D2, "copied_late", 5, LATE), _row(D2, "copied_late", 5, LATE), _row(D2, "copied_late", 4, EARLY),
    ]
    write_daily_table(_features(spark, rows), store.features)
    repaired = _sorted(jobs.repair_feature_days(store))
    assert [(r[2], r[3]) for r in repaired] == [("once", 1), ("copied", 1), ("copied_late", 5), ("newer", 2)]
    kept = read_daily(spark, store.quarantine("property_features_daily"))
    assert [r[0] for r in sorted(kept.select("property_id").collect())] == ["unclear"] * 3 + ["zeros"] * 2
    # Only the day with repeats was written again, and a second repair changes nothing.
    before = superseded_folders(spark, store.features)
    assert len(before) == 1 and before[0].endswith("event_date=2024-01-28")
    assert _sorted(jobs.repair_feature_days(store)) == repaired
    assert superseded_folders(spark, store.features) == before and kept.count() == 5


def test_last_known_values_mix_days_and_follow_from_earlier_states(spark, store):
    rows = [
        _row(D1, "ash", 10, ctr=0.1), _row(D2, "ash", None, ctr=0.2), _row(D4, "ash", None, ctr=None),
        _row(D1, "elm", 7), _row(D2, "elm", 8), _row(D2, "elm", 8), _row(D4, "fir", 3),
    ]
    features = _features(spark, rows)
    write_daily_table(features, store.features)
    short = lambda df: [(r["property_id"], r["last_date"], r["rent"], r["ctr"], r["fav_rate"]) for r in df.orderBy("property_id").collect()]
    assert short(latest_known_features(features, D4)) == [("ash", D4, 10, 0.2, None), ("elm", D1, 7, 0.5, None), ("fir", D4, 3, 0.5, None)]
    for day in (D1, D2, D3, D4):
        assert _sorted(jobs.refresh_known_features(store, day)) == _sorted(latest_known_features(features, day)), day
    assert short(latest_known_features(features, D3)) == short(latest_known_features(features, D2))
    # A late correction of an old day is seen by a rebuild.
    replace_day_partition(_features(spark, [_row(D1, "elm", 70)]), store.features, D1)
    assert short(jobs.refresh_known_features(store, D4))[1][2] == 7
    assert short(jobs.refresh_known_features(store, D4, rebuild=True))[1][2] == 70


def _activity(spark):
    at = datetime(2024, 1, 20, tzinfo=UTC)
    search = spark.createDataFrame([("s", "ash", "q", 1, at)] * 4, SEARCH_LOG)
    pv = spark.createDataFrame([("ash", "u", at), ("ash", "u", at), ("elm", "u", at), ("gone", "v", at), ("ash", None, at)], PV_LOG)
    fav = spark.createDataFrame([("fir", "u", "favorite", at), ("fir", "w", "inquiry", at), ("fir", "w", "Inquiry", at)], FAVORITE_LOG)
    return jobs.Activity(master_df(spark), search, pv, fav)


def test_verification_counts_each_way_to_differ(spark):
    rebuilt = jobs.backfill_rows(_activity(spark), [D1])
    ash = rebuilt.where("property_id = 'ash'")
    stored = (
        ash.withColumn("ctr", F.col("ctr") + 1e-10)
        .unionByName(rebuilt.where("property_id = 'fir'").withColumn("rent", F.col("rent") + 1).withColumn("area_m2", F.lit(None).cast("double")))
        .unionByName(rebuilt.where("property_id = 'yew'").withColumn("ctr", F.lit(0.5)))
        .unionByName(rebuilt.where("property_id = 'elm'")).unionByName(rebuilt.where("property_id = 'elm'"))
        .unionByName(_features(spark, [_row(D3, "unknown")]))
    )
    got = {(r["event_date"], r["column_name"]): tuple(r)[2:] for r in jobs.verify_stored_features(_activity(spark), stored).collect()}
    assert len(got) == 16 and all(sum(n[1:]) == n[0] for n in got.values())
    assert {n for (day, _), n in got.items() if day == D3} == {(0, 0, 0, 0, 0)}
    assert got[D1, "rent"] == (3, 2, 1, 0, 0) and got[D1, "area_m2"] == (3, 2, 0, 0, 1)
    assert got[D1, "ctr"] == (3, 2, 0, 1, 0) and got[D1, "popularity_score"] == (3, 3, 0, 0, 0)
    assert jobs.verify_stored_features(_activity(spark), stored.where("false")).count() == 0


def test_user_features_by_hand(spark, store):
    for day in (D3, D4, D4):
        got = jobs.build_user_features(store, _activity(spark), day).orderBy("user_id").collect()
    assert [tuple(r) for r in got] == [
        (D4, "u", 3, 2, 1, 0, (71000 + 233000) / 2, 6.5, (19.5 + 74.0) / 2),
        (D4, "v", 1, 1, 0, 0, None, None, None),
        (D4, "w", 0, 0, 0, 1, None, None, None),
    ]
    from featurekiln.schemas import USER_FEATURES_DAILY

    assert read_daily(spark, store.user_features, USER_FEATURES_DAILY).groupBy("event_date").count().count() == 2


def test_a_lookup_reads_only_the_buckets_of_its_keys(spark, store):
    from featurekiln.sources.snapshot import read_snapshot

    write_daily_table(_features(spark, [_row(D4, f"k{i:04}", i) for i in range(2000)]), store.features)
    jobs.sync_online_snapshot(store, D4)
    keys = spark.createDataFrame([(f"k{i:04}",) for i in range(0, 2000, 200)], "property_id string")
    some = read_snapshot(spark, store.snapshots, D4, keys)
    folders = some.select(F.regexp_extract(F.input_file_name(), "bucket=([0-9]+)", 1)).distinct().count()
    assert folders <= 10 and some.join(keys, "property_id").count() == 10
    assert read_snapshot(spark, store.snapshots, D4).count() == 2000


def test_the_serving_view_is_todays_unless_a_day_is_given(spark):
    from featurekiln.functions.timeutil import business_date
    from featurekiln.operators.lookup import serving_view

    today = business_date(datetime.now(UTC))
    view = serving_view(_features(spark, [_row(today, "new"), _row(D1, "old")]))
    assert [r["property_id"] for r in view.collect()] == ["new"]


def test_one_export_request_is_run_by_its_id(spark, store):
    import pytest

    from featurekiln.schemas import EXPORT_REQUESTS

    write_daily_table(_features(spark, [_row(D4, "ash", 5), _row(D3, "ash", 4)]), store.features)
    at = datetime(2024, 1, 29, 20, tzinfo=UTC)  # already the 30th in Tokyo
    requests = spark.createDataFrame([(1, at, "online", "elm", None), (2, at, "online", "elm, ash,ash", "out")], EXPORT_REQUESTS)
    done = jobs.export_request(store, requests, 2)
    assert [(r["position"], r["rent"]) for r in done.rows.orderBy("position").collect()] == [(2, 5), (3, 5)]
    assert done.export.path.endswith("out/property_features_20240130.csv") and [tuple(r) for r in done.skipped.collect()] == [(1, "elm")]
    assert jobs.export_request(store, requests, 2, as_of=D3).rows.first()["rent"] == 4
    with pytest.raises(LookupError):
        jobs.export_request(store, requests, 3)
