"""Tables stored by day, each day published by a pointer.

Layout::

    <table>/version=<v>/<day column>=YYYY-MM-DD/part-*.parquet    rows of one write, for one or more days
    <table>/_published/<day column>=YYYY-MM-DD/<v>                 empty file: this day is now version v

A write first stores its rows as a new version (which validates every REQUIRED column) and then publishes
its days by creating one empty file for each.  Readers take the newest published version of each day, so they
see the old day or the new one and never none, a failed build changes nothing, and a job may replace days
that it is still reading.  A day built without rows is published as cleared.  Versions that no day points to
any more stay until the table's owner removes them; ``superseded_folders`` lists them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.runtime import create_marker, list_paths, path_exists, remove_own_dir
from featurekiln.schemas import ENTITY_KEY, PROPERTY_FEATURES_DAILY
from featurekiln.sources.tables import conform_to_schema, write_partitioned_clustered

DAY_COL = "event_date"
CLEARED = ".cleared"


def _version_folder(table_path: str, version: str) -> str:
    return f"{table_path.rstrip('/')}/version={version}"


def _pointers(spark: SparkSession, table_path: str) -> dict[str, str]:
    """Folder name of each published day, such as ``event_date=2025-04-14``, and its newest pointer."""
    newest: dict[str, str] = {}
    for path in list_paths(spark, f"{table_path.rstrip('/')}/_published/*/*"):
        day, pointer = path.rsplit("/", 2)[-2:]
        newest[day] = max(pointer, newest.get(day, ""))
    return newest


def published_days(spark: SparkSession, table_path: str) -> list[date]:
    """Days that have rows, in order."""
    found = _pointers(spark, table_path).items()
    return sorted(date.fromisoformat(day.split("=", 1)[1]) for day, pointer in found if not pointer.endswith(CLEARED))


def read_daily(
    spark: SparkSession, table_path: str, schema: T.StructType = PROPERTY_FEATURES_DAILY
) -> DataFrame:
    """The published days of a table in declared column order (empty if never written)."""
    current = sorted(
        f"{_version_folder(table_path, pointer)}/{day}"
        for day, pointer in _pointers(spark, table_path).items()
        if not pointer.endswith(CLEARED)
    )
    if not current:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_path).parquet(*current).select(*schema.fieldNames())


def superseded_folders(spark: SparkSession, table_path: str) -> list[str]:
    """Day folders that no pointer leads to any more.

    Nothing here removes them: readers that started earlier may still need them, and a write that is
    not published yet is listed too.
    """
    current = {f"version={pointer}/{day}" for day, pointer in _pointers(spark, table_path).items()}
    return [p for p in list_paths(spark, f"{table_path.rstrip('/')}/version=*/*=*") if "/".join(p.rsplit("/", 2)[-2:]) not in current]


def write_version(
    df: DataFrame,
    table_path: str,
    schema: T.StructType = PROPERTY_FEATURES_DAILY,
    table: str = "property_features_daily",
    day_col: str = DAY_COL,
    keys: Sequence[str] = (ENTITY_KEY,),
) -> str:
    """Store rows of any days as a version that nothing points to yet, and return its name.

    Versions are named by the time of their writing, so that of two writes the later one is the newer.
    """
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    folder = _version_folder(table_path, version)
    try:
        write_partitioned_clustered(conform_to_schema(df, schema, table), folder, day_col, keys, mode="errorifexists")
    except Exception:
        remove_own_dir(df.sparkSession, folder)
        raise
    return version


def publish_day(spark: SparkSession, table_path: str, version: str, day: date, day_col: str = DAY_COL) -> None:
    """Let a day point to its rows in a version; a day without rows there is cleared."""
    name = f"{day_col}={day.isoformat()}"
    found = path_exists(spark, f"{_version_folder(table_path, version)}/{name}")
    create_marker(spark, f"{table_path.rstrip('/')}/_published/{name}/{version}{'' if found else CLEARED}")


def replace_days(
    df: DataFrame,
    table_path: str,
    days: Iterable[date],
    schema: T.StructType = PROPERTY_FEATURES_DAILY,
    table: str = "property_features_daily",
    day_col: str = DAY_COL,
    keys: Sequence[str] = (ENTITY_KEY,),
) -> None:
    """Replace the rows of the given days and keep every other day.

    A row whose day is NULL or not among ``days``, or that lacks a REQUIRED value, fails the write before
    any stored day is touched.
    """
    days = sorted(set(days))
    if not days:
        return
    message = F.lit(f"{table}: {day_col} is NULL or not among the replaced days")
    checked = df.withColumn(day_col, F.when(F.col(day_col).isin(*days), F.col(day_col)).otherwise(F.raise_error(message)))
    version = write_version(checked, table_path, schema, table, day_col, keys)
    for day in days:
        publish_day(df.sparkSession, table_path, version, day, day_col)


def replace_day_partition(
    df: DataFrame,
    table_path: str,
    day: date,
    schema: T.StructType = PROPERTY_FEATURES_DAILY,
    table: str = "property_features_daily",
    day_col: str = DAY_COL,
    keys: Sequence[str] = (ENTITY_KEY,),
) -> None:
    """Replace the rows of one day and keep every other day (see ``replace_days``)."""
    replace_days(df, table_path, [day], schema, table, day_col, keys)


def write_daily_table(df: DataFrame, table_path: str, schema: T.StructType = PROPERTY_FEATURES_DAILY) -> None:
    """Store a whole daily table; days published before and absent from ``df`` are cleared."""
    spark = df.sparkSession
    version = write_version(df, table_path, schema)
    written = [p.rsplit("=", 1)[1] for p in list_paths(spark, f"{_version_folder(table_path, version)}/{DAY_COL}=*")]
    for day in {date.fromisoformat(d) for d in written} | set(published_days(spark, table_path)):
        publish_day(spark, table_path, version, day)
