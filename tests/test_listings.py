"""Listing reports on small tables worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from featurekiln.operators.listings import attribute_history, clicks_by_rank, relative_rents

NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)


def test_attributes_that_return_start_a_new_span(spark):
    rents = [("a", 1, 50), ("a", 2, 50), ("a", 4, 50), ("a", 5, None), ("a", 6, None), ("a", 7, 50), ("b", 1, 50), ("b", 2, 60), ("b", 2, 60)]
    rows = [(key, date(2024, 5, day), rent, 1, 1, 1.0) for key, day, rent in rents]
    features = spark.createDataFrame(rows, "property_id string, event_date date, rent long, walk_min long, age_years long, area_m2 double")
    got = {(r.property_id, r.valid_from.day, r.valid_to.day, r.days, r.rent) for r in attribute_history(features).collect()}
    assert got == {("a", 1, 4, 3, 50), ("a", 5, 6, 2, None), ("a", 7, 7, 1, 50), ("b", 1, 1, 1, 50)}
    assert attribute_history(features.limit(0)).count() == 0


def test_rents_are_compared_within_a_ward(spark):
    rows = [("a", 10, 1.0, "X", "east"), ("b", 20, 1.0, " x　", "East"), ("c", 60, 2.0, "x", "east\n"), ("d", 40, 1.0, "x", "east"),
            ("e", 10, 0.0, "x", "east"), ("f", 10, 1.0, "x", None), ("g", None, 1.0, "x", "west"), ("h", 1, float("nan"), "x", "west")]
    master = spark.createDataFrame(rows, "property_id string, rent long, area_m2 double, city string, ward string")
    got = {r.property_id: tuple(r)[1:] for r in relative_rents(master).collect()}
    assert got == {
        "a": (10.0, 4, 25.0, 0.4), "b": (20.0, 4, 25.0, 0.8), "c": (30.0, 4, 25.0, 1.2), "d": (40.0, 4, 25.0, 1.6), "e": (None, 4, 25.0, None),
        "f": (10.0, None, None, None), "g": (None, 0, None, None), "h": (None, 0, None, None),
    }


def test_views_are_credited_to_the_newest_impression(spark):
    at = lambda minutes: NOON + timedelta(minutes=minutes)
    shown = [("a", 1, at(0)), ("a", 3, at(10)), ("a", 2, at(10)), ("a", None, at(10)), ("b", None, at(0)), ("c", 5, at(0)), ("d", 1, at(-60 * 24 * 40))]
    viewed = [("a", at(5)), ("a", at(10)), ("a", at(40)), ("a", at(41)), ("b", at(1)), ("b", at(1)), ("c", at(-1)), ("e", at(0))]
    search = spark.createDataFrame(shown, "property_id string, rank long, timestamp timestamp")
    pv = spark.createDataFrame(viewed, "property_id string, timestamp timestamp")
    got = {tuple(r) for r in clicks_by_rank(search, pv, NOON.date()).collect()}
    assert got == {(1, 1, 1, 1.0), (2, 1, 2, 2.0), (3, 1, 0, 0.0), (5, 1, 0, 0.0), (None, 2, 2, 1.0)}
