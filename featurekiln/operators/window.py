"""Trailing-window activity counts.

The three logs are filtered (the bound reaches each Parquet scan), tagged with
their source, unioned and counted in ONE aggregation per key.  Spark's partial
aggregation collapses each task's rows to one row per key before the shuffle, so
a hot listing costs one row per task rather than one per event, and the master
is joined once instead of three times.

A count is NULL when its log has no window row for the key, and 0 only when the
log has rows but none qualify (favorites and inquiries over action rows).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekiln.functions.timeutil import utc_date, window_start
from featurekiln.schemas import ENTITY_KEY

SEARCH, PAGE_VIEW, ACTION = 1, 2, 3
# Action values counted by feature builds; they match exactly (case and spaces matter).
FAVORITE_ACTION = "favorite"
INQUIRY_ACTION = "inquiry"
COUNT_COLUMNS = ["impressions", "page_views", "action_rows", "favorites", "inquiries"]
LOG_NAMES = {SEARCH: "search_log", PAGE_VIEW: "pv_log", ACTION: "favorite_log"}


def trailing_window_filter(
    df: DataFrame, start: datetime, until: datetime | None = None, ts: str = "timestamp"
) -> DataFrame:
    """Rows at or after ``start`` and, when given, strictly before ``until``.

    On a stored log partitioned by UTC ``log_date`` the same bounds are also
    stated on the partition column, so whole day folders outside the window are
    never listed or read.
    """
    cond = F.col(ts) >= F.lit(start)
    if until is not None:
        cond = cond & (F.col(ts) < F.lit(until))
    if "log_date" in df.columns:
        cond = cond & (F.col("log_date") >= F.lit(start.astimezone(timezone.utc).date()))
        if until is not None:
            cond = cond & (F.col("log_date") <= F.lit(until.astimezone(timezone.utc).date()))
    return df.where(cond)


def union_tagged_events(
    search: DataFrame | None, pv: DataFrame, fav: DataFrame, keys: Sequence[str] = (ENTITY_KEY,)
) -> DataFrame:
    """The logs as (keys, timestamp, source, action); duplicates kept.

    Counts by a key that impressions lack, such as the user, leave the search log out.
    """
    no_action = F.lit(None).cast("string")
    actions = fav.select(*keys, "timestamp", F.lit(ACTION).alias("source"), F.col("action"))
    events = pv.select(*keys, "timestamp", F.lit(PAGE_VIEW).alias("source"), no_action.alias("action")).unionByName(actions)
    if search is None:
        return events
    return search.select(*keys, "timestamp", F.lit(SEARCH).alias("source"), no_action.alias("action")).unionByName(events)


def _rows_of(source: int) -> Column:
    return F.sum(F.when(F.col("source") == F.lit(source), F.lit(1)))


def _actions_of(kind: str) -> Column:
    matched = F.when(F.col("action") == F.lit(kind), F.lit(1)).otherwise(F.lit(0))
    return F.sum(F.when(F.col("source") == F.lit(ACTION), matched))


def count_activity(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per key (and any extra ``by`` columns): impressions, page views, action rows,
    favorites and inquiries."""
    return events.groupBy(*(by or [ENTITY_KEY])).agg(
        _rows_of(SEARCH).alias("impressions"),
        _rows_of(PAGE_VIEW).alias("page_views"),
        _rows_of(ACTION).alias("action_rows"),
        _actions_of(FAVORITE_ACTION).alias("favorites"),
        _actions_of(INQUIRY_ACTION).alias("inquiries"),
    )


def window_activity_counts(
    search: DataFrame,
    pv: DataFrame,
    fav: DataFrame,
    as_of: date,
    lookback_days: int = 28,
    until: datetime | None = None,
) -> DataFrame:
    """Counts per listing over [00:00 UTC of as_of - lookback, until)."""
    start = window_start(as_of, lookback_days)
    events = union_tagged_events(
        trailing_window_filter(search, start, until),
        trailing_window_filter(pv, start, until),
        trailing_window_filter(fav, start, until),
    )
    return count_activity(events)


def daily_activity_counts(
    search: DataFrame, pv: DataFrame, fav: DataFrame, start: datetime, until: datetime | None = None
) -> DataFrame:
    """Counts per (listing, UTC day of timestamp) for rows in [start, until)."""
    events = union_tagged_events(
        trailing_window_filter(search, start, until),
        trailing_window_filter(pv, start, until),
        trailing_window_filter(fav, start, until),
    )
    dated = events.withColumn("log_date", utc_date(F.col("timestamp")))
    return count_activity(dated, [ENTITY_KEY, "log_date"])


def window_counts_from_daily(daily: DataFrame, as_of: date, lookback_days: int = 28) -> DataFrame:
    """Trailing-window counts summed from per-day counts.

    The window starts at a UTC midnight and has no end, so it is exactly the days
    from as_of - lookback on; sums over days keep NULL where every day is NULL.
    """
    start_day = window_start(as_of, lookback_days).date()
    recent = daily.where(F.col("log_date") >= F.lit(start_day))
    return recent.groupBy(ENTITY_KEY).agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS])
