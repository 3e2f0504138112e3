"""Serving view, lookup snapshots and keyed lookups.

The keyed store is re-expressed as data: a day's snapshot is the set of keys that
have exactly one feature row on that day, and a batch of per-key fetches is one
join of a (request, position, key) table to the snapshot.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.functions.keylists import split_key_list
from featurekiln.functions.timeutil import BUSINESS_TZ, business_date, local_date
from featurekiln.operators.positions import ordered_positions
from featurekiln.schemas import ENTITY_KEY, FEATURE_DESCRIPTIONS, FEATURES, SERVING_COLUMNS

ONLINE, OFFLINE = "online", "bq"


def day_slice(features: DataFrame, day: date) -> DataFrame:
    """The rows of one day; on a day-partitioned table this prunes to one folder."""
    return features.where(F.col("event_date") == F.lit(day))


def serving_view(features: DataFrame, day: date | None = None) -> DataFrame:
    """A day's rows reduced to the key and the seven registered features.

    Without a day it is today's view, by the date in Asia/Tokyo.  'Latest' means this day only: there is no
    fallback to a key's older rows.
    """
    day = day or business_date(datetime.now(timezone.utc))
    return day_slice(features, day).select(*SERVING_COLUMNS)


def feature_group_history(features: DataFrame) -> DataFrame:
    """Bulk read of the feature group: key, feature time and registered features,
    each feature column carrying its registered description."""
    cols = [F.col(ENTITY_KEY), F.col("feature_timestamp")]
    for name, text in FEATURE_DESCRIPTIONS.items():
        cols.append(F.col(name).alias(name, metadata={"comment": text, "description": text}))
    return features.select(*cols)


def preview_rows(view: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in ascending key order, numbered from 1.

    Planned as a top-n: each task keeps its first ``n`` rows, so only n rows per
    task are merged and the final numbering sees ``n`` rows.
    """
    key = F.col(ENTITY_KEY).asc()
    top = view.orderBy(key).limit(n)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(key)).cast("long"))
    return numbered.select("position", *SERVING_COLUMNS)


def distinct_entity_keys(view: DataFrame) -> DataFrame:
    return view.select(ENTITY_KEY).distinct()


def _one_row_per_key(rows: DataFrame, keys: list[str], columns: list[str] = FEATURES) -> DataFrame:
    """Row count per key with the values of one of its rows (the only one when
    the count is 1).  The values are fixed-width, so this stays a hash aggregate."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), *[F.first(c).alias(c) for c in columns]
    )


def unrepeated_rows(rows: DataFrame, keys: list[str], columns: list[str] = FEATURES) -> DataFrame:
    """Keys with exactly one row, and its values; of repeated ones no row can be said to be right."""
    return _one_row_per_key(rows, keys, columns).where(F.col("rows") == 1).select(*keys, *columns)


def snapshot_of_view(view: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a day's serving view into (snapshot rows, rejected repeated keys).

    A key with exactly one row that day is served with that row's values; a key
    with several rows is rejected, since no row can be said to win.
    """
    grouped = _one_row_per_key(view, [ENTITY_KEY])
    snapshot = grouped.where(F.col("rows") == 1).select(ENTITY_KEY, *FEATURES)
    rejected = grouped.where(F.col("rows") > 1).select(ENTITY_KEY, F.col("rows").cast("long"))
    return snapshot, rejected


def day_snapshots(features: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Snapshots of many days at once: (event_date, key, seven values).

    ``days`` (one column ``event_date``) restricts the days built.
    """
    if days is not None:
        features = features.join(days.distinct(), "event_date", "left_semi")
    return unrepeated_rows(features, ["event_date", ENTITY_KEY])


def request_mode(fetch_source) -> F.Column:
    """Export mode: the source lower-cased (not trimmed); unset means the bulk path."""
    return F.coalesce(F.lower(fetch_source), F.lit(OFFLINE))


def online_requests(requests: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Online export requests with their business day: (request_id, day, entity_keys)."""
    return requests.where(request_mode(F.col("fetch_source")) == F.lit(ONLINE)).select(
        "request_id", local_date(F.col("requested_at"), tz).alias("day"), "entity_keys"
    )


def explode_key_list(requests: DataFrame, keep: list[str]) -> DataFrame:
    return requests.select(
        *keep, F.posexplode(split_key_list(F.col("entity_keys"))).alias("_pos", ENTITY_KEY)
    ).select(*keep, (F.col("_pos") + 1).cast("long").alias("position"), ENTITY_KEY)


def split_export_key_lists(requests: DataFrame) -> DataFrame:
    """One row per listed key: (request_id, position, property_id), order and repeats kept.

    A NULL list, or one of only commas and white space, gives no rows.
    """
    return explode_key_list(requests, ["request_id"])


def day_key_positions(features: DataFrame, days: DataFrame) -> DataFrame:
    """Each listed day's distinct keys numbered from 1 in ascending key order."""
    wanted = features.join(days.select(F.col("day").alias("event_date")).distinct(), "event_date", "left_semi")
    keys = wanted.select(F.col("event_date").alias("day"), ENTITY_KEY).distinct()
    return ordered_positions(keys, ["day"], [ENTITY_KEY])


def lookup_features(keys: DataFrame, snapshot: DataFrame, on: list[str]) -> DataFrame:
    """Snapshot values of every requested key found; misses are skipped."""
    return keys.join(snapshot, on, "inner")


def missing_keys(keys: DataFrame, snapshot: DataFrame, on: list[str]) -> DataFrame:
    """Requested keys the snapshot does not hold."""
    return keys.join(snapshot.select(*on), on, "left_anti")
