"""Data-quality profiles and activity reports over the stored tables.

Every profile aggregates before it joins or ranks, and distinct counts are
computed in two levels (first per (group, value), then per group), so a hot
listing or a hot action value is spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.functions.timeutil import utc_date, window_start
from featurekiln.operators.window import FAVORITE_ACTION, INQUIRY_ACTION, trailing_window_filter
from featurekiln.schemas import ENTITY_KEY


def repeated_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their row count and how many distinct
    rows they have (all columns compared, NULL equal to NULL)."""
    keys = list(keys)
    exact = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = exact.groupBy(*keys).agg(
        F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    )
    return per_key.where(F.col("rows") > 1)


def tag_logs(logs: dict[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Union of several logs' ``columns`` with a ``log`` name column first."""
    tagged = [df.select(F.lit(name).alias("log"), *columns) for name, df in logs.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def unknown_log_keys(master: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """(log, key) pairs whose key is not a master key, with row count and time span.

    Logs are aggregated per key first, so the anti join sees one row per key.
    """
    per_key = tag_logs(logs, [ENTITY_KEY, "timestamp"]).groupBy("log", ENTITY_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    master_keys = master.select(ENTITY_KEY).distinct()
    return per_key.join(master_keys, ENTITY_KEY, "left_anti").select(
        "log", ENTITY_KEY, "rows", "first_seen", "last_seen"
    )


def _rows_and_keys(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Rows and distinct listings per group, in two aggregation levels."""
    groups = list(groups)
    per_key = df.groupBy(*groups, ENTITY_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(*groups).agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("properties")
    )


def unknown_action_kinds(fav: DataFrame) -> DataFrame:
    """Action values other than the exactly-counted ones, with rows and listings."""
    other = fav.where(~F.col("action").isin(FAVORITE_ACTION, INQUIRY_ACTION))
    return _rows_and_keys(other, ["action"]).select("action", "rows", "properties")


def log_partition_counts(logs: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct listings per (log, UTC day of timestamp)."""
    dated = tag_logs(logs, [ENTITY_KEY, "timestamp"]).withColumn("log_date", utc_date(F.col("timestamp")))
    return _rows_and_keys(dated, ["log", "log_date"]).select("log", "log_date", "rows", "properties")


def top_by_impressions(
    search: DataFrame, as_of: date, lookback_days: int = 28, k: int = 100, until: datetime | None = None
) -> DataFrame:
    """The ``k`` listings with most window impressions, ties by ascending key.

    Counting is a partial aggregation; ranking is a top-k (each task keeps its
    best ``k``), so only ``k`` rows per task reach the final ordering.
    """
    window = trailing_window_filter(search, window_start(as_of, lookback_days), until)
    counts = window.groupBy(ENTITY_KEY).agg(F.count(F.lit(1)).cast("long").alias("impressions"))
    top = counts.orderBy(F.col("impressions").desc(), F.col(ENTITY_KEY).asc()).limit(k)
    ranked = Window.orderBy(F.col("impressions").desc(), F.col(ENTITY_KEY).asc())
    return top.select(F.row_number().over(ranked).cast("long").alias("position"), ENTITY_KEY, "impressions")


def distinct_viewers(
    pv: DataFrame,
    as_of: date,
    lookback_days: int = 28,
    until: datetime | None = None,
    method: str = "exact",
    sketch_lg_k: int = 12,
) -> DataFrame:
    """Distinct signed-in viewers per listing in the window.

    ``method="exact"`` counts in two levels: (listing, viewer) pairs are
    de-duplicated in a shuffle keyed on both columns (so a hot listing spreads
    over all tasks), then counted per listing with partial aggregation.  It is
    exact, which also satisfies any error bound.

    ``method="sketch"`` merges one HLL sketch per listing and task
    (``hll_sketch_agg`` with 2**sketch_lg_k buckets, about 1.6% relative error at
    the default).  Sketches stay small for listings with few viewers and are
    bounded for hot ones, so the shuffle no longer grows with distinct pairs.
    """
    window = trailing_window_filter(pv, window_start(as_of, lookback_days), until)
    signed_in = window.where(F.col("user_id").isNotNull())
    if method == "sketch":
        sketch = F.hll_sketch_agg(F.col("user_id"), sketch_lg_k)
        return signed_in.groupBy(ENTITY_KEY).agg(F.hll_sketch_estimate(sketch).cast("long").alias("viewers"))
    if method != "exact":
        raise ValueError(f"unknown method {method!r}; use 'exact' or 'sketch'")
    pairs = signed_in.select(ENTITY_KEY, "user_id").distinct()
    return pairs.groupBy(ENTITY_KEY).agg(F.count(F.lit(1)).cast("long").alias("viewers"))


def snapshot_coverage(features: DataFrame) -> DataFrame:
    """Per stored day: feature rows, distinct listings, listings the lookup
    snapshot serves (exactly one row), listings it rejects, and the served share."""
    per_key = features.groupBy("event_date", ENTITY_KEY).agg(F.count(F.lit(1)).alias("_n"))
    per_day = per_key.groupBy("event_date").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.count_if(F.col("_n") == 1).cast("long").alias("served"),
        F.count_if(F.col("_n") > 1).cast("long").alias("rejected"),
    )
    return per_day.withColumn("served_share", F.col("served") / F.col("listings"))


def feature_freshness(master: DataFrame, features: DataFrame, as_of: date) -> DataFrame:
    """Per master listing: its newest stored feature day up to ``as_of``, how many
    days that lags ``as_of`` (NULL when it never had a row), and whether the lookup
    snapshot of ``as_of`` serves it."""
    upto = features.where(F.col("event_date") <= F.lit(as_of))
    per_key = upto.groupBy(ENTITY_KEY).agg(
        F.max("event_date").alias("last_feature_date"),
        F.count_if(F.col("event_date") == F.lit(as_of)).alias("_today"),
    )
    keys = master.select(ENTITY_KEY).distinct()
    joined = keys.join(per_key, ENTITY_KEY, "left")
    return joined.select(
        ENTITY_KEY,
        "last_feature_date",
        F.datediff(F.lit(as_of), F.col("last_feature_date")).cast("long").alias("days_behind"),
        (F.coalesce(F.col("_today"), F.lit(0)) == 1).alias("served_today"),
    )
