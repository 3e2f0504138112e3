"""Comparisons between exports, snapshots and stored replies.

Values compare null-safely (NULL equals NULL and differs from any value) and
doubles compare exactly.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekiln.functions.timeutil import BUSINESS_TZ, local_date
from featurekiln.operators.lookup import day_snapshots, serving_view, snapshot_of_view, unrepeated_rows
from featurekiln.schemas import ENTITY_KEY, FEATURES

COMPARED = [*FEATURES, "popularity_score"]


def values_differ(left: str, right: str, columns: list[str] = FEATURES) -> Column:
    """True when any of ``columns`` differs between two aliased sides."""
    cond = None
    for c in columns:
        diff = ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = diff if cond is None else (cond | diff)
    return cond


def agreement_by_column(stored: DataFrame, rebuilt: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """How far two versions of feature rows agree, per day and column.

    Compared are the listing-days that both sides have exactly once.  Every day of ``stored`` has a row for each column,
    even if nothing could be compared.  Values are the same if both are NULL, they are identical or they are at
    most ``tolerance`` apart.
    """
    pair = ["event_date", ENTITY_KEY]
    side = lambda rows, name: unrepeated_rows(rows, pair, COMPARED).select(*pair, F.struct(*COMPARED).alias(name))
    both = side(stored, "stored").join(side(rebuilt, "rebuilt"), pair)
    # Days without any compared key still get their rows.
    both = both.unionByName(stored.select("event_date").distinct(), allowMissingColumns=True)
    met = F.col(ENTITY_KEY).isNotNull()

    def counts(name: str) -> Column:
        old, new = F.col(f"stored.{name}"), F.col(f"rebuilt.{name}")
        same = old.eqNullSafe(new) | F.coalesce(F.abs(old - new) <= tolerance, F.lit(False))
        filled = old.isNotNull() & new.isNotNull()
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(met).alias("compared"),
            F.count_if(met & same).alias("same"),
            F.count_if(met & filled & ~same).alias("different"),
            F.count_if(met & old.isNotNull() & new.isNull()).alias("only_stored"),
            F.count_if(met & old.isNull() & new.isNotNull()).alias("only_rebuilt"),
        )

    counted = both.groupBy("event_date").agg(F.array(*[counts(name) for name in COMPARED]).alias("columns"))
    return counted.select("event_date", F.inline("columns"))


def serving_view_changes(features: DataFrame, d1: date, d2: date) -> DataFrame:
    """Keys added, removed or changed between the snapshots of ``d1`` and ``d2``."""
    old, _ = snapshot_of_view(serving_view(features, d1))
    new, _ = snapshot_of_view(serving_view(features, d2))
    joined = old.alias("o").join(new.alias("n"), F.col(f"o.{ENTITY_KEY}") == F.col(f"n.{ENTITY_KEY}"), "full_outer")
    change = (
        F.when(F.col(f"o.{ENTITY_KEY}").isNull(), F.lit("added"))
        .when(F.col(f"n.{ENTITY_KEY}").isNull(), F.lit("removed"))
        .when(values_differ("o", "n"), F.lit("changed"))
    )
    key = F.coalesce(F.col(f"o.{ENTITY_KEY}"), F.col(f"n.{ENTITY_KEY}")).alias(ENTITY_KEY)
    return joined.select(key, change.alias("change")).where(F.col("change").isNotNull())


def compare_online_offline(features: DataFrame, as_of: date) -> DataFrame:
    """Keys whose bulk-export rows and keyed-lookup rows differ as multisets.

    Offline rows are the day's serving view; online rows are each key's snapshot
    row, if any.  Both sides are counted per (key, values) and compared.
    """
    view = serving_view(features, as_of)
    snapshot, _ = snapshot_of_view(view)
    values = F.struct(*[F.col(c) for c in FEATURES]).alias("_values")
    offline = view.groupBy(ENTITY_KEY, values).agg(F.count(F.lit(1)).alias("_off"))
    online = snapshot.groupBy(ENTITY_KEY, values).agg(F.count(F.lit(1)).alias("_on"))
    both = offline.join(online, [ENTITY_KEY, "_values"], "full_outer").fillna(0, ["_off", "_on"])
    per_key = both.groupBy(ENTITY_KEY).agg(
        F.sum("_off").cast("long").alias("offline_rows"),
        F.sum("_on").cast("long").alias("online_rows"),
        F.max((F.col("_off") != F.col("_on")).cast("int")).alias("_differs"),
    )
    return per_key.where(F.col("_differs") == 1).select(ENTITY_KEY, "offline_rows", "online_rows")


def stale_lookup_responses(
    replies: DataFrame, features: DataFrame, tz: str = BUSINESS_TZ, fetch_times: DataFrame | None = None
) -> DataFrame:
    """Replies that disagree with the snapshot of the business day they were fetched.

    ``replies`` holds response_id, property_id, fetched_at and the seven features.
    ``fetch_times`` (a ``fetched_at`` column, e.g. of the raw stored replies) may
    stand in for the replies when choosing which days' snapshots to build, so the
    day list does not need the decoded bodies.
    """
    dated = replies.withColumn("event_date", local_date(F.col("fetched_at"), tz))
    times = fetch_times if fetch_times is not None else replies
    days = times.select(local_date(F.col("fetched_at"), tz).alias("event_date"))
    snapshots = day_snapshots(features, days)
    joined = dated.alias("r").join(
        snapshots.alias("s"),
        (F.col("r.event_date") == F.col("s.event_date")) & (F.col(f"r.{ENTITY_KEY}") == F.col(f"s.{ENTITY_KEY}")),
        "left",
    )
    reason = F.when(F.col(f"s.{ENTITY_KEY}").isNull(), F.lit("not_in_snapshot")).when(
        values_differ("r", "s"), F.lit("values_differ")
    )
    return joined.select(
        F.col("r.response_id").alias("response_id"), F.col(f"r.{ENTITY_KEY}").alias(ENTITY_KEY), reason.alias("reason")
    ).where(F.col("reason").isNotNull())
