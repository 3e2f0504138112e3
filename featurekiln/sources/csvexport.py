"""Dated CSV exports of the serving columns.

An export of day D lives at ``<root>/<prefix>/property_features_YYYYMMDD.csv``.
Spark writes that name as a folder of range-sorted part files, so rows are in
key (or request) order across the parts and the export scales past one
machine; ``single_file=True`` funnels everything through one task instead.
Fields use UTF-8, a header line, doubled quotes inside quoted values and an empty
field for NULL; white space is written as is.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.functions.timeutil import date_stamp
from featurekiln.schemas import SERVING, serving_schema

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FILE_PREFIX = "property_features_"
DEFAULT_PREFIX = "exports"


class EmptyExport(RuntimeError):
    """The export has no rows, so nothing was written."""


@dataclass(frozen=True)
class ExportResult:
    path: str
    rows_written: int
    rows_read: int
    frame: DataFrame


def clean_prefix(prefix: str | None) -> str:
    """Export folder prefix with leading and trailing '/' removed; unset means 'exports'."""
    return DEFAULT_PREFIX if prefix is None else prefix.strip("/")


def clean_prefix_col(prefix: Column) -> Column:
    return F.coalesce(F.regexp_replace(prefix, r"^/+|/+$", ""), F.lit(DEFAULT_PREFIX))


def export_file_name(prefix: str | None, day: date) -> str:
    """Relative name of a day's export, e.g. ``exports/property_features_20250414.csv``."""
    return f"{clean_prefix(prefix)}/{FILE_PREFIX}{date_stamp(day)}.csv"


def export_path(root: str, prefix: str | None, day: date) -> str:
    """Where a day's export lives under ``root``; a prefix may not climb out of it."""
    name = export_file_name(prefix, day)
    if any(part == ".." for part in name.split("/")):
        raise ValueError(f"export prefix {prefix!r} leaves the export folder")
    return f"{root.rstrip('/')}/{name.lstrip('/')}"


def require_non_empty(df: DataFrame, what: str = "export") -> None:
    """Stop before anything is written when there is nothing to export."""
    if df.isEmpty():
        raise EmptyExport(f"{what}: no rows to export")


def write_dated_csv(
    df: DataFrame,
    path: str,
    order_by: list[str | Column],
    columns: list[str] | None = None,
    single_file: bool = False,
) -> int:
    """Write ``df`` in ``order_by`` order to ``path`` and return the rows written.

    A rerun for the same day replaces the same export.
    """
    columns = columns or SERVING.fieldNames()
    counted = Observation("rows_written")
    ordered = df.orderBy(*order_by)
    if single_file:
        ordered = ordered.coalesce(1)
    out = ordered.select(*columns).observe(counted, F.count(F.lit(1)).alias("n"))
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return int(counted.get["n"])


def read_back_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read an export by its header with the declared column types."""
    schema = schema or serving_schema()
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def latest_export_path(spark: SparkSession, root: str, prefix: str | None = None) -> str:
    """The complete export under ``prefix`` whose name sorts last (the newest date)."""
    folder = f"{root.rstrip('/')}/{clean_prefix(prefix)}"
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/{FILE_PREFIX}*.csv")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    done = sorted(
        str(s.getPath().toString())
        for s in statuses
        if fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    )
    if not done:
        raise FileNotFoundError(f"no complete export under {folder}")
    return done[-1]
