"""Physical plans: filters reach the scans, scans read only needed columns, no
Python runs in the hot path, and rankings are top-k rather than full sorts."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import datetime, timezone

from featurekiln.plans import catalog


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_feature_build_pushes_the_window_bound_and_prunes_columns(spark, data_root):
    tables = f"{data_root}/sf0.001"
    from featurekiln.operators.features import compute_daily_features
    from featurekiln.plans.catalog import AS_OF, activity_tables

    a = activity_tables(spark, tables)
    plan = _plan(compute_daily_features(a.master, a.search, a.pv, a.fav, AS_OF))
    assert plan.count("GreaterThanOrEqual(timestamp,2025-03-17") == 3
    assert "ReadSchema: struct<property_id:string,timestamp:timestamp>" in plan
    assert "query" not in plan.split("ReadSchema")[1].split("\n")[0]
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert plan.count("Exchange hashpartitioning(property_id") <= 2


def test_no_python_in_any_batch_query(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for name in ["window_rates", "window_activity_counts", "resolve_export_requests", "widen_lookup_responses",
                 "stale_lookup_responses", "unknown_log_keys", "log_partition_counts", "approx_distinct_viewers"]:
        plan = _plan(getattr(catalog, name)(spark, tables))
        assert "EvalPython" not in plan and "InPandas" not in plan, name


def test_each_reply_is_parsed_once(spark, data_root):
    plan = _plan(catalog.widen_lookup_responses(spark, f"{data_root}/sf0.001"))
    assert plan.count("from_json") == 1


def test_top_listings_is_a_top_k(spark, data_root):
    plan = _plan(catalog.top_properties_by_impressions(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_stored_logs_are_pruned_by_day(spark, tmp_path):
    from datetime import date

    from featurekiln.operators.features import compute_daily_features
    from featurekiln.plans import jobs
    from featurekiln.plans.store import FeatureStore
    from featurekiln.schemas import PV_LOG

    store = FeatureStore(str(tmp_path / "store"))
    rows = [("k", "u", datetime(2024, 1, d, 12, tzinfo=timezone.utc)) for d in (1, 10, 20, 29)]
    for name in ("search_log", "pv_log", "favorite_log"):
        df = spark.createDataFrame(rows, PV_LOG)
        if name == "search_log":
            df = df.selectExpr("'s' AS search_id", "property_id", "'q' AS query", "1L AS rank", "timestamp")
        if name == "favorite_log":
            df = df.selectExpr("property_id", "user_id", "'favorite' AS action", "timestamp")
        jobs.ingest_log(store, name, df)
    jobs.reload_property_master(store, spark.createDataFrame(
        [("k", 1, 1, 1, 1.0, "1K", "c", "w")],
        "property_id string, rent bigint, walk_min bigint, age_years bigint, area_m2 double, layout string, city string, ward string",
    ))
    a = jobs.Activity.from_store(spark, store)
    built = compute_daily_features(a.master, a.search, a.pv, a.fav, date(2024, 1, 30), lookback_days=14)
    plan = _plan(built)
    assert plan.count("PartitionFilters: [isnotnull(log_date") == 3
    assert len(re.findall(r"PartitionFilters: \[.*log_date#\d+ >= 2024-01-16", plan)) == 3
    row = built.collect()[0]
    assert (row["ctr"], row["fav_rate"]) == (1.0, 1.0)
