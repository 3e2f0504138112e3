"""Streams survive restarts: files arriving between runs are counted exactly once."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from featurekiln.operators.window import window_activity_counts
from featurekiln.plans.store import FeatureStore
from featurekiln.schemas import FAVORITE_LOG, PV_LOG, SEARCH_LOG
from featurekiln.streaming import jobs
from featurekiln.streaming.sources import log_stream

UTC = timezone.utc
AS_OF = date(2024, 1, 30)
SCHEMAS = {"search_log": SEARCH_LOG, "pv_log": PV_LOG, "favorite_log": FAVORITE_LOG}


_ARROW = {
    "search_log": pa.schema([("search_id", pa.string()), ("property_id", pa.string()), ("query", pa.string()),
                             ("rank", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))]),
    "pv_log": pa.schema([("property_id", pa.string()), ("user_id", pa.string()), ("timestamp", pa.timestamp("us", tz="UTC"))]),
    "favorite_log": pa.schema([("property_id", pa.string()), ("user_id", pa.string()), ("action", pa.string()),
                               ("timestamp", pa.timestamp("us", tz="UTC"))]),
}


def _land(spark, folder, name, rows, part):
    """Drop one new Parquet file into the log's landing folder."""
    os.makedirs(f"{folder}/{name}", exist_ok=True)
    columns = list(zip(*rows))
    table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(_ARROW[name], columns)}, schema=_ARROW[name])
    pq.write_table(table, f"{folder}/{name}/part{part}.parquet")


def _batches():
    base = datetime(2024, 1, 10, tzinfo=UTC)
    first = {
        "search_log": [("s", f"k{i % 3}", "q", 1, base + timedelta(hours=i)) for i in range(10)],
        "pv_log": [("k0", None, base), ("k1", "u", base + timedelta(days=40))],
        "favorite_log": [("k0", "u", "favorite", base), ("k0", "u", "Favorite", base)],
    }
    late = {
        "search_log": [("s", "k0", "q", 1, base - timedelta(days=30)), ("s", "k9", "q", 1, base)],
        "pv_log": [("k0", "u", base), ("k0", "u", base)],
        "favorite_log": [("k2", "u", "inquiry", base + timedelta(days=1))],
    }
    return first, late


def _streams(spark, folder):
    return {n: log_stream(spark, f"{folder}/{n}", n, file_glob="*.parquet") for n in SCHEMAS}


def test_window_counts_and_ingest_resume_without_double_counting(spark, tmp_path):
    folder = str(tmp_path / "landing")
    store = FeatureStore(str(tmp_path / "store"))
    partials, checkpoint = store.reports("counts"), str(tmp_path / "ck")
    first, late = _batches()
    for n, rows in first.items():
        _land(spark, folder, n, rows, 1)
    jobs.activity_counts_stream(_streams(spark, folder), partials, checkpoint).awaitTermination()
    jobs.ingest_logs_stream(_streams(spark, folder), store, str(tmp_path / "ck-ingest"))
    jobs.activity_counts_stream(_streams(spark, folder), partials, checkpoint).awaitTermination()
    for n, rows in late.items():
        _land(spark, folder, n, rows, 2)
    jobs.activity_counts_stream(_streams(spark, folder), partials, checkpoint).awaitTermination()
    jobs.ingest_logs_stream(_streams(spark, folder), store, str(tmp_path / "ck-ingest"))

    everything = {n: spark.createDataFrame(first[n] + late[n], SCHEMAS[n]) for n in SCHEMAS}
    batch = window_activity_counts(everything["search_log"], everything["pv_log"], everything["favorite_log"], AS_OF)
    assert sorted(tuple(r) for r in jobs.current_window_counts(spark, partials, AS_OF).collect()) == sorted(
        tuple(r) for r in batch.collect()
    )
    counts = {(r["log"], str(r["log_date"])): r["rows"] for r in jobs.stored_partition_counts(spark, store, list(SCHEMAS)).collect()}
    assert sum(v for (log, _), v in counts.items() if log == "search_log") == 12
    assert counts[("search_log", "2023-12-11")] == 1
    assert sum(v for (log, _), v in counts.items() if log == "pv_log") == 4
    assert any(d.startswith("log_date=") for d in os.listdir(store.log("pv_log")))


def test_hourly_activity_kinds(spark, tmp_path):
    folder = str(tmp_path / "landing")
    first, late = _batches()
    for n in SCHEMAS:
        _land(spark, folder, n, first[n] + late[n], 1)
    partials = str(tmp_path / "hourly")
    jobs.hourly_activity_stream(_streams(spark, folder), partials, str(tmp_path / "ck")).awaitTermination()
    got = jobs.current_hourly_activity(spark, partials)
    kinds = {r["kind"]: r["n"] for r in got.groupBy("kind").agg(F.sum("events").alias("n")).collect()}
    assert kinds == {"impression": 12, "page_view": 4, "favorite": 1, "other_action": 1, "inquiry": 1}


def test_catalog_streams_tables_stored_as_folders(spark, tmp_path, data_root):
    from featurekiln.plans.catalog import read_table
    from featurekiln.streaming import catalog as streaming_catalog

    folder = tmp_path / "tables"
    for name in SCHEMAS:
        read_table(spark, f"{data_root}/sf0.001", name).repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    as_folders = streaming_catalog.stream_ingest_logs(spark, str(folder))
    as_files = streaming_catalog.stream_ingest_logs(spark, f"{data_root}/sf0.001")
    assert sorted(tuple(r) for r in as_folders.collect()) == sorted(tuple(r) for r in as_files.collect())


def test_streamed_ingest_keeps_daily_counts_current_for_the_incremental_build(spark, tmp_path):
    from featurekiln.plans import jobs as batch_jobs
    from tests.samples import master_df

    folder = str(tmp_path / "landing")
    store = FeatureStore(str(tmp_path / "store"))
    first, late = _batches()
    refreshed = []

    def refresh(days):
        refreshed.extend(days)
        batch_jobs.refresh_daily_activity(store, days)

    def ingest_all():
        jobs.ingest_logs_stream(_streams(spark, folder), store, str(tmp_path / "ck"), on_days_written=refresh)

    for n, rows in first.items():
        _land(spark, folder, n, rows, 1)
    ingest_all()
    for n, rows in late.items():
        _land(spark, folder, n, rows, 2)
    ingest_all()
    assert date(2023, 12, 11) in refreshed

    batch_jobs.reload_property_master(store, master_df(spark, [("k0", 1, 1, 1, 1.0, "1K", "c", "w"), ("k2", 2, 2, 2, 2.0, "1K", "c", "w")]))
    incremental = batch_jobs.build_daily_features_from_counts(store, as_of=AS_OF, now=datetime(2024, 1, 30, tzinfo=UTC))
    everything = {n: spark.createDataFrame(first[n] + late[n], SCHEMAS[n]) for n in SCHEMAS}
    raw_store = FeatureStore(str(tmp_path / "raw"))
    activity = batch_jobs.Activity(store.read_master(spark), everything["search_log"], everything["pv_log"], everything["favorite_log"])
    raw = batch_jobs.build_daily_features(raw_store, activity, AS_OF, datetime(2024, 1, 30, tzinfo=UTC))
    assert sorted(tuple(r) for r in incremental.collect()) == sorted(tuple(r) for r in raw.collect())


def test_streamed_rows_missing_required_values_go_to_quarantine(spark, tmp_path):
    folder = str(tmp_path / "landing")
    at = datetime(2024, 1, 10, tzinfo=UTC)
    # A row with no listing key, made up for the test.
    _land(spark, folder, "pv_log", [("k1", "u", at), (None, "u", at), ("k2", None, at)], 1)
    _land(spark, folder, "search_log", [("s", "k1", "q", 1, at)], 1)
    _land(spark, folder, "favorite_log", [("k1", "u", "favorite", at)], 1)

    single = FeatureStore(str(tmp_path / "single"))
    jobs.ingest_log_stream(_streams(spark, folder)["pv_log"], single, "pv_log", str(tmp_path / "ck1")).awaitTermination()
    together = FeatureStore(str(tmp_path / "together"))
    jobs.ingest_logs_stream(_streams(spark, folder), together, str(tmp_path / "ck2"))

    for store in (single, together):
        assert sorted(r["property_id"] for r in store.read_log(spark, "pv_log").collect()) == ["k1", "k2"]
        quarantined = spark.read.parquet(store.quarantine("pv_log")).collect()
        assert [(r["property_id"], r["user_id"]) for r in quarantined] == [(None, "u")]
    assert not os.path.exists(together.quarantine("search_log"))


def test_compaction_keeps_counts_exact_across_runs(spark, tmp_path):
    folder = str(tmp_path / "landing")
    partials, checkpoint = str(tmp_path / "counts"), str(tmp_path / "ck")
    hourly, hourly_ck = str(tmp_path / "hourly"), str(tmp_path / "hourly-ck")
    first, late = _batches()
    for n, rows in first.items():
        _land(spark, folder, n, rows, 1)
    jobs.activity_counts_stream(_streams(spark, folder), partials, checkpoint).awaitTermination()
    jobs.hourly_activity_stream(_streams(spark, folder), hourly, hourly_ck).awaitTermination()
    folded = jobs.compact_activity_counts(spark, partials)
    assert folded is not None and jobs.compact_activity_counts(spark, partials) == folded
    jobs.compact_hourly_activity(spark, hourly)
    for n, rows in late.items():
        _land(spark, folder, n, rows, 2)
    jobs.activity_counts_stream(_streams(spark, folder), partials, checkpoint).awaitTermination()
    jobs.hourly_activity_stream(_streams(spark, folder), hourly, hourly_ck).awaitTermination()

    everything = {n: spark.createDataFrame(first[n] + late[n], SCHEMAS[n]) for n in SCHEMAS}
    batch = window_activity_counts(everything["search_log"], everything["pv_log"], everything["favorite_log"], AS_OF)
    expected = sorted(tuple(r) for r in batch.collect())
    assert sorted(tuple(r) for r in jobs.current_window_counts(spark, partials, AS_OF).collect()) == expected
    jobs.compact_activity_counts(spark, partials)
    assert sorted(tuple(r) for r in jobs.current_window_counts(spark, partials, AS_OF).collect()) == expected
    total = jobs.current_hourly_activity(spark, hourly).agg(F.sum("events")).first()[0]
    assert total == sum(len(first[n]) + len(late[n]) for n in SCHEMAS)


def test_one_stream_of_counts_serves_two_dates_and_folds_itself(spark, tmp_path, monkeypatch):
    from featurekiln.streaming import sources

    monkeypatch.setattr(jobs, "FOLD_EVERY", 2)
    folder, partials, checkpoint = str(tmp_path / "landing"), str(tmp_path / "counts"), str(tmp_path / "ck")
    first, late = _batches()
    for part, rows in enumerate([first, late, first, late]):
        for n in SCHEMAS:
            _land(spark, folder, n, rows[n], part)
        jobs.activity_counts_stream(_streams(spark, folder), partials, checkpoint).awaitTermination()
    assert sources._compactions(spark, partials) == [1, 3]
    logs = [spark.createDataFrame((first[n] + late[n]) * 2, SCHEMAS[n]) for n in SCHEMAS]
    for day in (AS_OF, date(2024, 3, 1)):
        expected = sorted(tuple(r) for r in window_activity_counts(*logs, day).collect())
        assert sorted(tuple(r) for r in jobs.current_window_counts(spark, partials, day).collect()) == expected != []


def test_streamed_features_resume_and_equal_the_batch_build(spark, tmp_path):
    from featurekiln.plans import jobs as batch_jobs
    from featurekiln.sources.daily import read_daily
    from tests.samples import master_df

    folder, store = str(tmp_path / "landing"), FeatureStore(str(tmp_path / "store"))
    master = master_df(spark, [("k0", 1, 1, 1, 1.0, "1K", "c", "w"), ("k2", 2, 2, 2, 2.0, "1K", "c", "w")])
    first, late = _batches()
    for part, rows in enumerate([first, late]):
        for n in SCHEMAS:
            _land(spark, folder, n, rows[n], part)
        jobs.daily_features_stream(
            _streams(spark, folder), master, store, store.reports("counts"), str(tmp_path / "ck"), AS_OF
        ).awaitTermination()
    logs = [spark.createDataFrame(first[n] + late[n], SCHEMAS[n]) for n in SCHEMAS]
    built = batch_jobs.build_daily_features(FeatureStore(str(tmp_path / "batch")), batch_jobs.Activity(master, *logs), AS_OF)
    assert sorted(map(tuple, read_daily(spark, store.features).collect())) == sorted(map(tuple, built.collect()))
