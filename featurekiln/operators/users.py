"""Features of signed-in users: what they did in the window and what the listings they viewed are like."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.functions.timeutil import window_start
from featurekiln.operators.lookup import unrepeated_rows
from featurekiln.operators.window import count_activity, trailing_window_filter, union_tagged_events
from featurekiln.schemas import ENTITY_KEY, USER_FEATURES_DAILY, USER_KEY

AVERAGED = ["rent", "walk_min", "area_m2"]


def compute_user_features(master: DataFrame, pv: DataFrame, fav: DataFrame, as_of: date, lookback_days: int = 28) -> DataFrame:
    """One row per signed-in user with a page view or action in the trailing window of ``as_of``.

    Activity is first counted per user and listing, so a listing counts once in a user's means however often it was
    viewed.  Listings with no or several master rows and NULL attributes are left out of a mean.
    """
    start = window_start(as_of, lookback_days)
    known = F.col(USER_KEY).isNotNull()
    pv, fav = (trailing_window_filter(log, start).where(known) for log in (pv, fav))
    by = [USER_KEY, ENTITY_KEY]
    counts = count_activity(union_tagged_events(None, pv, fav, by), by)
    viewed = F.col("page_views").isNotNull()
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return (
        counts.join(unrepeated_rows(master, [ENTITY_KEY], AVERAGED), ENTITY_KEY, "left")
        .groupBy(USER_KEY)
        .agg(
            total("page_views"),
            F.count_if(viewed).alias("viewed_listings"),
            total("favorites"),
            total("inquiries"),
            *[F.avg(F.when(viewed, F.col(c))).alias(f"mean_{c}") for c in AVERAGED],
        )
        .withColumn("event_date", F.lit(as_of))
        .select(*USER_FEATURES_DAILY.fieldNames())
    )
