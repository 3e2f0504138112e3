"""Impressions with the clicks credited to them, worked by hand, and cleaned logs."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from featurekiln.operators import listings
from featurekiln.plans import jobs
from featurekiln.schemas import FAVORITE_LOG, PROPERTY_FEATURES_DAILY, PV_LOG, SEARCH_LOG

UTC = timezone.utc
NOON = datetime(2024, 1, 20, 12, tzinfo=UTC)
AS_OF = date(2024, 1, 30)


def _at(minutes, day=0):
    return NOON + timedelta(days=day, minutes=minutes)


def _logs(spark):
    search = [
        ("s1", "ash", "q", 1, _at(0)), ("s2", "ash", "q", 2, _at(0)), ("s3", "ash", "q", 1, _at(40)),
        ("s1", "elm", "q", 2, _at(0)), ("s4", "elm", "q", None, _at(5)), ("s5", "fir", "q", 2, _at(0)), ("s6", "ash", "q", 1, _at(0, day=2)),
    ]
    # The first view is 30 minutes after both impressions of ash; the third is a microsecond too late for elm.
    views = [("ash", "u", _at(30)), ("elm", "u", _at(3)), ("elm", None, _at(35) + timedelta(microseconds=1)), ("oak", "u", _at(1))]
    return spark.createDataFrame(search, SEARCH_LOG), spark.createDataFrame(views, PV_LOG)


def test_position_adjusted_clicks(spark):
    search, pv = _logs(spark)
    got = {r["property_id"]: tuple(r)[1:] for r in listings.position_adjusted_clicks(search, pv, AS_OF).collect()}
    # Rank 1 was shown 3 times and opened once, rank 2 also, and the unknown rank once and never.
    third = 1 / 3
    assert {k: (v[0], v[1], round(v[2], 9)) for k, v in got.items()} == {
        "ash": (4, 1, round(4 * third, 9)), "elm": (2, 1, round(third, 9)), "fir": (1, 0, round(third, 9)),
    }
    assert abs(got["ash"][3] - 0.75) < 1e-12 and got["fir"][3] == 0
    assert abs(sum(v[2] for v in got.values()) - sum(v[1] for v in got.values())) < 1e-12
    assert {r["adjusted_ctr"] for r in listings.position_adjusted_clicks(search, pv.where("false"), AS_OF).collect()} == {None}


def test_ranking_examples_know_only_earlier_days(spark):
    row = lambda day, key, rent: (date(2024, 1, day), None, key, rent, None, None, None, None, None, None, None)
    stored = [row(10, "ash", 1), row(20, "ash", 2), row(21, "ash", 3), row(21, "ash", 3), row(30, "ash", 9), row(20, "elm", 5)]
    search, pv = _logs(spark)
    made = lambda rows: listings.ranking_examples(search, pv, spark.createDataFrame(rows, PROPERTY_FEATURES_DAILY))
    got = {(r["search_id"], r["property_id"]): (r["opened"], r["feature_date"] and r["feature_date"].day, r["rent"]) for r in made(stored).collect()}
    assert got == {
        ("s1", "ash"): (True, 10, 1), ("s2", "ash"): (True, 10, 1), ("s3", "ash"): (False, 10, 1), ("s6", "ash"): (False, 20, 2),
        ("s1", "elm"): (True, None, None), ("s4", "elm"): (False, None, None), ("s5", "fir"): (False, None, None),
    }
    before = made([r for r in stored if r[0] < date(2024, 1, 22)])
    assert sorted(map(repr, before.collect())) == sorted(map(repr, made(stored).collect()))


def test_ranking_examples_deal_the_impressions_out_once(spark, capsys):
    search, pv = _logs(spark)
    listings.ranking_examples(search, pv, spark.createDataFrame([], PROPERTY_FEATURES_DAILY)).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[search_id", capsys.readouterr().out)) == 1


def test_logs_are_cleaned_without_dealing_them_out_before_the_write(spark, store, monkeypatch, capsys):
    handed, reload = [], jobs.truncate_reload
    monkeypatch.setattr(jobs, "truncate_reload", lambda rows, *args, **more: handed.append(rows) or reload(rows, *args, **more))
    search, _ = _logs(spark)
    assert jobs.clean_activity_logs(store, {"search_log": search.union(search), "favorite_log": spark.createDataFrame([], FAVORITE_LOG)}, _at(0, day=9)).count() == 7
    capsys.readouterr()
    for rows in handed:
        rows.explain()
    assert len(handed) == 2 and "Exchange" not in capsys.readouterr().out


def test_cleaned_logs_have_no_repeats_and_stay_the_same_when_cleaned_again(spark, store, tmp_path):
    from featurekiln.plans.store import FeatureStore

    search, pv = _logs(spark)
    late = _at(1, day=1)
    actions = [(" Favorite　", "u"), ("favorite", "u"), ("INQUIRY\n", "u"), ("favorites", "u"), ("Share", None), ("Share", None)]
    fav = spark.createDataFrame([("ash", user, action, _at(0)) for action, user in actions] + [("ash", "u", "Favorite", late)] * 2, FAVORITE_LOG)
    logs = {"search_log": search.union(search), "pv_log": pv, "favorite_log": fav}
    cleaned = jobs.clean_activity_logs(store, logs, late - timedelta(minutes=1))
    assert sorted(r["action"] for r in cleaned.where("log = 'favorite_log'").collect()) == ["Share", "favorite", "favorites", "inquiry"]
    assert cleaned.where("log = 'search_log'").count() == 6 and cleaned.where("log = 'pv_log'").count() == 4
    assert [r["action"] for r in spark.read.parquet(store.quarantine("favorite_log")).collect()] == ["Favorite", "Favorite"]
    again = {name: store.read_log(spark, name).select(*log.columns) for name, log in logs.items()}
    twice = jobs.clean_activity_logs(FeatureStore(str(tmp_path / "again")), again, late - timedelta(minutes=1))
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, cleaned.collect()))
    assert store.read_log(spark, "pv_log").select(F.countDistinct("log_date")).first()[0] == 1
