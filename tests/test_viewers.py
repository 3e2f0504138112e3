"""Distinct viewers: the sketch mode against the exact count on held-out tables."""

from __future__ import annotations

from datetime import date

from featurekiln.operators.profiles import distinct_viewers
from featurekiln.plans.catalog import read_table


def test_sketch_stays_within_the_error_bounds(spark, data_root):
    for folder in ("sf0.01", "odd"):
        pv = read_table(spark, f"{data_root}/{folder}", "pv_log")
        exact = distinct_viewers(pv, date(2025, 4, 14)).withColumnRenamed("viewers", "exact")
        sketch = distinct_viewers(pv, date(2025, 4, 14), method="sketch")
        rows = exact.join(sketch, "property_id", "full_outer").collect()
        assert rows and all(r["exact"] is not None and r["viewers"] is not None for r in rows)
        errors = [abs(r["viewers"] - r["exact"]) / r["exact"] for r in rows]
        assert sum(e <= 0.05 for e in errors) >= 0.99 * len(rows)
        assert max(errors) <= 0.15
        assert all(r["viewers"] == r["exact"] for r in rows if r["exact"] <= 10)


def test_repeated_views_and_anonymous_views_add_nothing(spark):
    from datetime import datetime, timezone

    from featurekiln.schemas import PV_LOG

    at = datetime(2025, 4, 1, tzinfo=timezone.utc)
    pv = spark.createDataFrame([("a", "u1", at), ("a", "u1", at), ("a", None, at), ("a", "U1", at), ("b", None, at)], PV_LOG)
    for method in ("exact", "sketch"):
        got = {r["property_id"]: r["viewers"] for r in distinct_viewers(pv, date(2025, 4, 14), method=method).collect()}
        assert got == {"a": 2}
