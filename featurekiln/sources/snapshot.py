"""Versioned lookup snapshots.

Each sync writes a complete new version folder and only then publishes it by appending one row to
the snapshot's manifest table.  Readers take the newest published version, so a sync that fails halfway is
never visible and the previous snapshot stays readable.

A version has one folder per bucket of keys, sorted by key.  Looking up a few keys reads only their buckets.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.runtime import path_exists
from featurekiln.schemas import ENTITY_KEY, SERVING
from featurekiln.sources.tables import literal_rows

MANIFEST = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("as_of", T.DateType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("rejected_path", T.StringType(), False),
        T.StructField("published_at", T.TimestampType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("rejected_keys", T.LongType(), False),
        T.StructField("buckets", T.IntegerType(), False),
    ]
)


STORED = T.StructType([*SERVING.fields, T.StructField("bucket", T.IntegerType(), False)])
#: Folders that the keys of a new version are dealt to.
BUCKETS = 64


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class NoSnapshotPublished(LookupError):
    """No snapshot version (for the requested day) has been published yet."""


@dataclass(frozen=True)
class SnapshotVersion:
    version: str
    as_of: date
    path: str
    rejected_path: str
    rows: int
    rejected_keys: int
    buckets: int


def _manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


def publish_snapshot(
    rows: DataFrame, rejected: DataFrame, root: str, as_of: date, now: datetime | None = None
) -> SnapshotVersion:
    """Write ``rows`` as a new version, dealt to buckets and ordered by key, then publish it.

    Versions are named by the wall-clock time of publishing, so the newest
    publish sorts last even when jobs run with an injected business clock;
    ``now`` is recorded only when no wall clock is wanted (tests).
    """
    spark = rows.sparkSession
    published = datetime.now(timezone.utc)
    version = f"{published:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    now = now or published
    path = f"{root.rstrip('/')}/versions/{version}"
    rejected_path = f"{root.rstrip('/')}/rejected/{version}"

    counted = Observation("snapshot_rows")
    order = ["bucket", ENTITY_KEY]
    dealt = rows.select(*SERVING.fieldNames(), bucket_of(F.col(ENTITY_KEY), BUCKETS).alias("bucket"))
    ordered = dealt.repartitionByRange(*order).sortWithinPartitions(*order)
    # Counted after the range partitioning, whose sampling pass would count every row again.
    ordered.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").partitionBy("bucket").parquet(path)
    n_rows = int(counted.get["n"])
    counted_rejected = Observation("rejected_keys")
    reported = rejected.observe(counted_rejected, F.count(F.lit(1)).alias("n"))
    reported.write.mode("errorifexists").parquet(rejected_path)
    n_rejected = int(counted_rejected.get["n"])

    entry = literal_rows(spark, [(version, as_of, path, rejected_path, now, n_rows, n_rejected, BUCKETS)], MANIFEST)
    entry.coalesce(1).write.mode("append").parquet(_manifest_path(root))
    return SnapshotVersion(version, as_of, path, rejected_path, n_rows, n_rejected, BUCKETS)


def latest_version(spark: SparkSession, root: str, as_of: date | None = None) -> SnapshotVersion:
    """The newest published version, optionally restricted to one day."""
    manifest_path = _manifest_path(root)
    if not path_exists(spark, manifest_path):
        raise NoSnapshotPublished(root)
    manifest = spark.read.schema(MANIFEST).parquet(manifest_path)
    if as_of is not None:
        manifest = manifest.where(F.col("as_of") == F.lit(as_of))
    newest = manifest.orderBy(F.col("version").desc()).limit(1).collect()
    if not newest:
        raise NoSnapshotPublished(f"{root} for {as_of}")
    r = newest[0]
    return SnapshotVersion(r["version"], r["as_of"], r["path"], r["rejected_path"], r["rows"], r["rejected_keys"], r["buckets"])


def read_snapshot(
    spark: SparkSession, root: str, as_of: date | None = None, keys: DataFrame | None = None
) -> DataFrame:
    """The rows of the newest published snapshot.

    With ``keys``, only the buckets that these keys belong to are read; they may hold other keys too.
    """
    v = latest_version(spark, root, as_of)
    if not v.rows:
        return spark.createDataFrame([], SERVING)
    stored = spark.read.schema(STORED).parquet(v.path)
    if keys is not None:
        wanted = keys.select(bucket_of(F.col(ENTITY_KEY), v.buckets)).distinct().collect()
        stored = stored.where(F.col("bucket").isin(*[r[0] for r in wanted]))
    return stored.select(*SERVING.fieldNames())
