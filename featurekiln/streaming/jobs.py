"""Streaming jobs over the three activity logs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from featurekiln.functions.timeutil import utc_date, utc_hour_start, utc_midnight
from featurekiln.operators.features import add_rates_and_score, left_join_counts, stamp_feature_rows
from featurekiln.operators.window import (
    COUNT_COLUMNS,
    FAVORITE_ACTION,
    INQUIRY_ACTION,
    count_activity,
    union_tagged_events,
    window_counts_from_daily,
)
from featurekiln.plans.store import FeatureStore
from featurekiln.runtime import path_exists
from featurekiln.schemas import ACTIVITY_DAILY, ATTRIBUTES, ENTITY_KEY, LOG_SCHEMAS, required_fields, stored_log_schema
from featurekiln.sources.daily import replace_day_partition
from featurekiln.streaming.sources import compact_partials, read_partials, write_batch

Trigger = dict


def _start(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, trigger: Trigger) -> StreamingQuery:
    return df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(**trigger).start()


# -------------------------------------------------------------------- ingestion


def _missing_required(name: str):
    cond = None
    for col in required_fields(LOG_SCHEMAS[name]):
        c = F.col(col).isNull()
        cond = c if cond is None else (cond | c)
    return cond


#: Rows that one task of a streamed ingest writes.
ROWS_PER_WRITER = 4_000_000


def _dealt(rows: DataFrame, size: int) -> DataFrame:
    """Spread rows evenly over as many tasks as ``size`` calls for, in order of day and key."""
    order = ["log_date", ENTITY_KEY, "timestamp"]
    return rows.repartitionByRange(max(1, -(-size // ROWS_PER_WRITER)), *order).sortWithinPartitions(*order)


def ingest_log_stream(
    stream: DataFrame,
    store: FeatureStore,
    name: str,
    checkpoint: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Append a log stream to the stored table, one folder per UTC ``log_date``.

    Rows with NULL in a required column go to the log's quarantine instead.
    Values are stored unchanged and late rows land in their own date.  A batch is
    dealt by ranges of (day, key, timestamp) to as many tasks as its rows call for, so a
    busy day, or a hot listing within it, is written by several tasks, and a small
    batch does not scatter one file per task into every day folder.  Each file is
    sorted by key.
    """
    missing = _missing_required(name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good = batch.where(~missing).withColumn("log_date", utc_date(F.col("timestamp")))
            write_batch(_dealt(good, batch.count()), store.log(name), batch_id, ["log_date"])
            write_batch(batch.where(missing), store.quarantine(name), batch_id)
        finally:
            batch.unpersist()

    return _start(stream, handle, checkpoint, trigger or {"availableNow": True})


def ingest_logs_stream(
    streams: dict[str, DataFrame],
    store: FeatureStore,
    checkpoint: str,
    trigger: Trigger | None = None,
    on_days_written: Callable[[list[date]], None] | None = None,
) -> None:
    """Ingest several log streams in ONE query until their input is consumed.

    The streams are tagged and unioned, so each micro-batch writes every log's
    rows (as ``ingest_log_stream`` does for one log) and only then reports the
    UTC days it touched, once.  A refresh hooked on ``on_days_written`` thus sees
    all logs of those days, and refreshes never race each other.
    """
    columns: dict[str, T.DataType] = {}
    for name in streams:
        for field in LOG_SCHEMAS[name].fields:
            columns.setdefault(field.name, field.dataType)
    tagged = None
    for name, stream in streams.items():
        part = stream.select(
            F.lit(name).alias("log"),
            *[(F.col(c) if c in stream.columns else F.lit(None).cast(t)).alias(c) for c, t in columns.items()],
        )
        tagged = part if tagged is None else tagged.unionByName(part)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            missing_any = None
            for name in streams:
                cond = (F.col("log") == F.lit(name)) & _missing_required(name)
                missing_any = cond if missing_any is None else (missing_any | cond)
            sizes = batch.groupBy("log").agg(
                F.count(F.lit(1)).alias("rows"), F.count_if(missing_any).alias("missing")
            ).collect()
            rows_of = {r["log"]: r["rows"] for r in sizes}
            missing_of = {r["log"]: r["missing"] for r in sizes}

            def write_log(name: str) -> set[date]:
                rows = batch.where(F.col("log") == F.lit(name)).select(*LOG_SCHEMAS[name].fieldNames())
                missing = _missing_required(name)
                good = rows.where(~missing).withColumn("log_date", utc_date(F.col("timestamp")))
                write_batch(
                    _dealt(good, rows_of.get(name, 0)),
                    store.log(name),
                    batch_id,
                    ["log_date"],
                )
                if missing_of.get(name, 0):
                    write_batch(rows.where(missing), store.quarantine(name), batch_id)
                if on_days_written is None:
                    return set()
                return {r["log_date"] for r in good.select("log_date").distinct().collect()}

            with ThreadPoolExecutor(max_workers=len(streams)) as pool:
                touched = set().union(*pool.map(write_log, list(streams)))
            if on_days_written is not None and touched:
                on_days_written(sorted(touched))
        finally:
            batch.unpersist()

    _start(tagged, handle, checkpoint, trigger or {"availableNow": True}).awaitTermination()


def stored_partition_counts(spark: SparkSession, store: FeatureStore, names: list[str]) -> DataFrame:
    """Rows per (log, log_date) of the stored logs."""
    frames = []
    for name in names:
        path = store.log(name)
        if not path_exists(spark, path):
            continue
        stored = spark.read.schema(stored_log_schema(name).add("batch_id", T.LongType())).parquet(path)
        frames.append(stored.groupBy(F.lit(name).alias("log"), "log_date").agg(F.count(F.lit(1)).alias("rows")))
    schema = "log string, log_date date, rows bigint"
    out = spark.createDataFrame([], schema)
    for f in frames:
        out = out.unionByName(f)
    return out


# ----------------------------------------------------------------------- counts


def _tagged(streams: dict[str, DataFrame]) -> DataFrame:
    return union_tagged_events(streams["search_log"], streams["pv_log"], streams["favorite_log"])


#: Micro-batches of partial counts after which they are folded into one.
FOLD_EVERY = 50


def activity_counts_stream(
    streams: dict[str, DataFrame],
    partials: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Count each micro-batch's rows per listing and UTC day and store them as partials.

    The counts serve the window of any date (see ``current_window_counts``), and no row is dropped for lateness.
    Every ``FOLD_EVERY`` batches the partials so far are folded, so readers never sum more than that many.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("log_date", utc_date(F.col("timestamp")))
        write_batch(count_activity(dated, [ENTITY_KEY, "log_date"]), partials, batch_id)
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            compact_activity_counts(batch.sparkSession, partials)
        if after_batch is not None:
            after_batch(batch_id)

    return _start(_tagged(streams), handle, checkpoint, trigger or {"availableNow": True})


def current_window_counts(spark: SparkSession, partials: str, as_of: date, lookback_days: int = 28) -> DataFrame:
    """Trailing-window counts of a date from the running counts (NULL stays NULL)."""
    return window_counts_from_daily(read_partials(spark, partials, ACTIVITY_DAILY), as_of, lookback_days)


def compact_activity_counts(spark: SparkSession, partials: str) -> int | None:
    """Fold the partial counts so far into one compaction (see ``compact_partials``)."""
    return compact_partials(spark, partials, ACTIVITY_DAILY, [ENTITY_KEY, "log_date"], COUNT_COLUMNS)


def daily_features_stream(
    streams: dict[str, DataFrame],
    master: DataFrame,
    store: FeatureStore,
    partials: str,
    checkpoint: str,
    as_of: date,
    lookback_days: int = 28,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Keep day ``as_of`` of the feature table current as log rows stream in.

    The day is built once at the start, so that it is right even if no log file ever comes.  After
    each micro-batch's partial counts are stored, it is rebuilt from the static master
    and the running counts and swapped in; other days stay.
    """
    spark = master.sparkSession
    attributes = master.select(ENTITY_KEY, *ATTRIBUTES)

    def rebuild(_batch_id: int) -> None:
        counts = current_window_counts(spark, partials, as_of, lookback_days)
        rows = stamp_feature_rows(add_rates_and_score(left_join_counts(attributes, counts)), as_of, utc_midnight(as_of))
        replace_day_partition(rows, store.features, as_of)

    rebuild(-1)
    return activity_counts_stream(streams, partials, checkpoint, trigger, rebuild)


def _activity_kind(source_log: str) -> F.Column:
    if source_log == "search_log":
        return F.lit("impression")
    if source_log == "pv_log":
        return F.lit("page_view")
    action = F.col("action")
    return (
        F.when(action == F.lit(FAVORITE_ACTION), F.lit("favorite"))
        .when(action == F.lit(INQUIRY_ACTION), F.lit("inquiry"))
        .otherwise(F.lit("other_action"))
    )


def hourly_activity_stream(
    streams: dict[str, DataFrame], partials: str, checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Count each micro-batch's rows per (listing, kind, UTC hour) as partials.

    Late, stale and future-dated rows all count in their own hour.
    """
    kinds = None
    for name, s in streams.items():
        part = s.select(ENTITY_KEY, _activity_kind(name).alias("kind"), "timestamp")
        kinds = part if kinds is None else kinds.unionByName(part)

    def handle(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.groupBy(ENTITY_KEY, "kind", utc_hour_start(F.col("timestamp")).alias("hour_start")).agg(
            F.count(F.lit(1)).alias("events")
        )
        write_batch(hourly, partials, batch_id)

    return _start(kinds, handle, checkpoint, trigger or {"availableNow": True})


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField(ENTITY_KEY, T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("events", T.LongType()),
    ]
)


def current_hourly_activity(spark: SparkSession, partials: str) -> DataFrame:
    """Events per (listing, kind, UTC hour) summed over all batches."""
    stored = read_partials(spark, partials, HOURLY_SCHEMA)
    return stored.groupBy(ENTITY_KEY, "kind", "hour_start").agg(F.sum("events").cast("long").alias("events"))


def compact_hourly_activity(spark: SparkSession, partials: str) -> int | None:
    """Fold the hourly batches so far into one compaction (see ``compact_partials``)."""
    return compact_partials(spark, partials, HOURLY_SCHEMA, [ENTITY_KEY, "kind", "hour_start"], ["events"])
