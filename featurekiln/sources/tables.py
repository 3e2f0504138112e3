"""Declared-schema scans and whole-table writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class RequiredValueMissing(ValueError):
    """A REQUIRED column holds NULL, so the write was rejected."""


def scan_table(
    spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet table with its declared schema (never an inferred one).

    Selecting ``columns`` here lets the scan read only those columns.
    """
    df = spark.read.schema(schema).parquet(path)
    names = list(columns) if columns is not None else schema.fieldNames()
    return df.select(*names)


def literal_rows(spark: SparkSession, rows: Sequence[Sequence[object]], schema: T.StructType) -> DataFrame:
    """A small table of literal rows, built as one array of named structs and
    unnested in the plan (no Python-side row conversion), typed by ``schema``."""
    structs = [
        F.struct(*[F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(row, schema.fields)])
        for row in rows
    ]
    if not structs:
        return spark.createDataFrame([], schema)
    return spark.range(1).select(F.inline(F.array(*structs))).select(*schema.fieldNames())


def required_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]


def _guard(col: Column, name: str, table: str) -> Column:
    message = F.lit(f"{table}: NULL in required column {name}")
    return F.when(col.isNull(), F.raise_error(message)).otherwise(col)


def conform_to_schema(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Fit rows to the declared columns and types, in declared order.

    Each REQUIRED column is guarded so that a NULL there fails the job that writes it.
    """
    cols = []
    for field in schema.fields:
        col = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            col = _guard(col, field.name, table)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def reject_missing_required(df: DataFrame, columns: Sequence[str], table: str = "table") -> None:
    """Fail before anything is written when a REQUIRED column holds NULL.

    The check reads only the required columns, so it is far cheaper than the write
    it protects; it keeps an overwrite from deleting good data for a bad load.
    """
    if not columns:
        return
    missing = None
    for name in columns:
        cond = F.col(name).isNull()
        missing = cond if missing is None else (missing | cond)
    if not df.select(*columns).where(missing).isEmpty():
        raise RequiredValueMissing(f"{table}: NULL in a required column of {list(columns)}")


def write_partitioned_clustered(
    df: DataFrame,
    path: str,
    day_col: str,
    keys: Sequence[str],
    tiebreak: Sequence[str] = (),
    mode: str = "overwrite",
    once: bool = False,
) -> None:
    """Store a table with one folder per day, rows ordered by key within each day.

    Range partitioning on (day, key, tiebreak) balances the files even when one key
    holds a large share of a day: the tiebreak column lets a hot key span several
    files, which stay in key order.  Sorted files give tight min/max statistics,
    so key lookups skip row groups.  With ``once``, equal rows are stored once; they are dealt to the same
    file anyway, so finding them moves no data.
    """
    order = [day_col, *keys, *tiebreak]
    dealt = df.repartitionByRange(*order)
    (
        (dealt.distinct() if once else dealt)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(day_col)
        .parquet(path)
    )


def truncate_reload(
    df: DataFrame,
    path: str,
    schema: T.StructType,
    table: str,
    partition_by: str | None = None,
    keys: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    once: bool = False,
) -> None:
    """Replace every row of a table, keeping its declared schema.

    NULLs in REQUIRED columns are rejected before the old rows are touched.  ``once`` stores equal rows of a
    partitioned table once.
    """
    conformed = conform_to_schema(df, schema, table)
    reject_missing_required(df, required_columns(schema), table)
    if partition_by is not None:
        write_partitioned_clustered(conformed, path, partition_by, keys, tiebreak, once=once)
    elif keys:
        conformed.repartitionByRange(*keys, *tiebreak).sortWithinPartitions(*keys, *tiebreak).write.mode(
            "overwrite"
        ).parquet(path)
    else:
        conformed.write.mode("overwrite").parquet(path)
