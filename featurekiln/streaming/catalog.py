"""The streaming jobs, runnable over a folder of Parquet tables.

Each function streams the folder's activity-log files (``<log>.parquet``) until
they are consumed, in a fresh store under the session's checkpoint folder, and
returns the final result.  Run parameters are those of the batch catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.plans.catalog import AS_OF, LOOKBACK_DAYS, fresh_store, read_table
from featurekiln.runtime import is_directory
from featurekiln.schemas import LOG_SCHEMAS
from featurekiln.sources.daily import read_daily
from featurekiln.streaming import jobs
from featurekiln.streaming.sources import log_stream


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A log stored as ``<name>.parquet``: a folder of part files, or one file."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return log_stream(spark, path, name, file_glob="*.parquet")
    return log_stream(spark, tables_dir, name, file_glob=f"{name}.parquet")


def _streams(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: _stream(spark, tables_dir, name) for name in LOG_SCHEMAS}


def stream_ingest_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the three log streams into day folders; rows per (log, log_date) stored."""
    store = fresh_store(spark, "stream-ingest")
    jobs.ingest_logs_stream(_streams(spark, tables_dir), store, store.staging("checkpoints"))
    return jobs.stored_partition_counts(spark, store, list(LOG_SCHEMAS))


def stream_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-window counts of AS_OF kept current from the log streams."""
    store = fresh_store(spark, "stream-counts")
    partials = store.reports("window_counts")
    jobs.activity_counts_stream(_streams(spark, tables_dir), partials, store.staging("checkpoint")).awaitTermination()
    return jobs.current_window_counts(spark, partials, AS_OF, LOOKBACK_DAYS)


def stream_daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day AS_OF of the feature table, maintained from the log streams."""
    store = fresh_store(spark, "stream-features")
    master = read_table(spark, tables_dir, "property_master")
    q = jobs.daily_features_stream(
        _streams(spark, tables_dir), master, store, store.reports("window_counts"), store.staging("checkpoint"),
        AS_OF, LOOKBACK_DAYS,
    )
    q.awaitTermination()
    return read_daily(spark, store.features).where(F.col("event_date") == F.lit(AS_OF))


def stream_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-listing activity per UTC hour, from the log streams."""
    store = fresh_store(spark, "stream-hourly")
    partials = store.reports("hourly_activity")
    q = jobs.hourly_activity_stream(_streams(spark, tables_dir), partials, store.staging("checkpoint"))
    q.awaitTermination()
    return jobs.current_hourly_activity(spark, partials)
