"""Listings viewed together by the same users, and suggestions drawn from them.

Views are cut into slices as long as the allowed gap.  Two views in one slice are always close enough, and
of two neighbouring slices only the last view in the earlier and the first in the later one matter.  So a
listing needs one row per user and slice, and views are compared within a user's two slices, never within
the user's whole history.  A slice in which a user views very many listings (a crawler) is split further, so
that its pairs come from many tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.functions.timeutil import window_start
from featurekiln.operators.window import trailing_window_filter
from featurekiln.schemas import ENTITY_KEY

#: Listings of one user's slice that one task pairs with the others of that slice.
SPLIT_LISTINGS = 1_000


def signed_in_views(pv: DataFrame, as_of: date, lookback_days: int = 28) -> DataFrame:
    """The window's page views by signed-in users."""
    return trailing_window_filter(pv, window_start(as_of, lookback_days)).where(F.col("user_id").isNotNull())


def _slices(views: DataFrame, minutes: int) -> DataFrame:
    """Per user, slice and listing the first and last view, with the number of parts the slice is split into."""
    time = F.unix_micros("timestamp")
    length = minutes * 60_000_000
    seen = views.groupBy("user_id", F.floor(time / F.lit(length)).alias("slice"), ENTITY_KEY).agg(
        F.min(time).alias("first"), F.max(time).alias("last")
    )
    sizes = seen.groupBy("user_id", "slice").agg(F.count(F.lit(1)).alias("listings"))
    busy = sizes.where(F.col("listings") > SPLIT_LISTINGS).select(
        "user_id", "slice", F.ceil(F.col("listings") / SPLIT_LISTINGS).cast("int").alias("parts")
    )
    return seen.join(busy, ["user_id", "slice"], "left").na.fill(1, ["parts"])


def viewed_together(views: DataFrame, minutes: int = 30) -> DataFrame:
    """(one, other, users): how many users viewed both listings at most ``minutes`` apart; ``one`` sorts first.

    Repeated views by the same user add nothing.
    """
    seen = _slices(views, minutes)
    # Each listing of a slice goes to one part of it; the listings it meets there go to all parts.
    dealt = seen.select(
        "user_id", "slice", F.pmod(F.xxhash64(ENTITY_KEY), F.col("parts")).cast("int").alias("part"), F.col(ENTITY_KEY).alias("a"), "last"
    )
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    same = seen.select("user_id", "slice", every_part, F.col(ENTITY_KEY).alias("b"), F.lit(None).cast("long").alias("first"))
    # The next slice's listings come to this one, which may be split into another number of parts.
    parts = seen.where("parts > 1").select("user_id", "slice", F.col("parts").alias("parts_here")).distinct()
    ahead = seen.select("user_id", (F.col("slice") - 1).alias("slice"), F.col(ENTITY_KEY).alias("b"), "first")
    ahead = ahead.join(parts, ["user_id", "slice"], "left").select(
        "user_id", "slice", F.explode(F.sequence(F.lit(0), F.coalesce("parts_here", F.lit(1)) - 1)).alias("part"), "b", "first"
    )
    close = F.when(F.col("first").isNull(), F.col("a") < F.col("b")).otherwise(
        (F.col("a") != F.col("b")) & (F.col("first") - F.col("last") <= minutes * 60_000_000)
    )
    met = dealt.join(same.unionByName(ahead), ["user_id", "slice", "part"]).where(close)
    pairs = met.select("user_id", F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other")).distinct()
    return pairs.groupBy("one", "other").agg(F.count(F.lit(1)).alias("users"))


def co_viewed_listings(pv: DataFrame, as_of: date, lookback_days: int = 28, minutes: int = 30, k: int = 10) -> DataFrame:
    """Per listing the ``k`` listings that most users viewed around the same time.

    Returns property_id, position, related_id and users; ties go by related_id.  Views by unknown users are left out.
    """
    pairs = viewed_together(signed_in_views(pv, as_of, lookback_days), minutes)
    both = pairs.select(F.col("one").alias(ENTITY_KEY), F.col("other").alias("related_id"), "users").unionByName(
        pairs.select(F.col("other").alias(ENTITY_KEY), F.col("one").alias("related_id"), "users")
    )
    best = Window.partitionBy(ENTITY_KEY).orderBy(F.desc("users"), "related_id")
    ranked = both.withColumn("position", F.row_number().over(best).cast("long")).where(F.col("position") <= k)
    return ranked.select(ENTITY_KEY, "position", "related_id", "users")


def recommend_listings(
    pv: DataFrame, master: DataFrame, as_of: date, lookback_days: int = 28, minutes: int = 30, k: int = 10, n: int = 10
) -> DataFrame:
    """Per user the ``n`` unseen listings of the master most often viewed together with those the user has seen.

    The score adds up the ``users`` of ``co_viewed_listings`` over the listings seen; ties go by property_id.
    """
    seen = signed_in_views(pv, as_of, lookback_days).select("user_id", ENTITY_KEY).distinct()
    related = co_viewed_listings(pv, as_of, lookback_days, minutes, k)
    offered = related.join(master.select(F.col(ENTITY_KEY).alias("related_id")), "related_id", "left_semi")
    scored = (
        seen.join(offered, ENTITY_KEY)
        .groupBy("user_id", F.col("related_id").alias(ENTITY_KEY))
        .agg(F.sum("users").alias("score"))
        .join(seen, ["user_id", ENTITY_KEY], "left_anti")
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), ENTITY_KEY)
    ranked = scored.withColumn("position", F.row_number().over(best).cast("long")).where(F.col("position") <= n)
    return ranked.select("user_id", "position", ENTITY_KEY, "score")
