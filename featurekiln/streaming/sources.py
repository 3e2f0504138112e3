"""Streaming readers of landed log files, and the per-batch partial tables the
streams write: idempotent batch writes, reads and compactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.runtime import path_exists
from featurekiln.schemas import LOG_SCHEMAS


def log_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream the Parquet files of one log in arrival order, with its declared schema.

    ``file_glob`` picks the log's files inside a folder shared with other tables.
    ``max_files_per_trigger`` bounds a micro-batch, so a first run over a long log takes several.
    """
    reader = spark.readStream.schema(LOG_SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``batch_id``, replacing that batch only."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or []), "batch_id")
        .parquet(path)
    )


def _compactions(spark: SparkSession, partials: str) -> list[int]:
    """Batch ids up to which complete compactions of ``partials`` exist."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{partials.rstrip('/')}/_compacted/upto=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.globStatus(pattern) or []:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(status.getPath().getName().split("=", 1)[1]))
    return sorted(done)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


def read_partials(spark: SparkSession, partials: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """Rows of a per-batch partial table: the newest compaction, if any, plus the
    batches after it (up to ``upto``); folded batch folders are pruned, never read."""
    if not path_exists(spark, partials):
        return spark.createDataFrame([], schema)
    batches = spark.read.schema(_with_batch(schema)).parquet(partials)
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= F.lit(upto))
    done = [c for c in _compactions(spark, partials) if upto is None or c <= upto]
    if not done:
        return batches.select(*schema.fieldNames())
    compacted = spark.read.schema(schema).parquet(f"{partials.rstrip('/')}/_compacted/upto={done[-1]}")
    later = batches.where(F.col("batch_id") > F.lit(done[-1])).select(*schema.fieldNames())
    return compacted.unionByName(later)


def compact_partials(
    spark: SparkSession, partials: str, schema: T.StructType, keys: list[str], sums: list[str]
) -> int | None:
    """Fold every batch written so far into one compaction of summed partials.

    Nothing is deleted: readers switch to the new compaction once it is complete
    and skip the batch folders it covers; batches arriving meanwhile stay after
    it.  Returns the last batch id folded in.
    """
    if not path_exists(spark, partials):
        return None
    last = spark.read.schema(_with_batch(schema)).parquet(partials).agg(F.max("batch_id")).first()[0]
    done = _compactions(spark, partials)
    if last is None or (done and done[-1] >= last):
        return done[-1] if done else None
    folded = read_partials(spark, partials, schema, upto=last).groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in sums]
    )
    # A compaction that an earlier run left unfinished is written again.
    folded.select(*schema.fieldNames()).write.mode("overwrite").parquet(
        f"{partials.rstrip('/')}/_compacted/upto={last}"
    )
    return last
