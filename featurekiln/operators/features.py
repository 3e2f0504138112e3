"""Feature rows: master attributes, windowed rates and the popularity score."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekiln.functions.rates import SCORE_WEIGHTS, safe_rate, weighted_score
from featurekiln.functions.timeutil import utc_midnight
from featurekiln.operators.window import window_activity_counts
from featurekiln.schemas import ATTRIBUTES, ENTITY_KEY, PROPERTY_FEATURES_DAILY


def left_join_counts(master: DataFrame, counts: DataFrame) -> DataFrame:
    """Every master row with its counts; log keys unknown to the master drop out.

    Both sides grow with the number of listings, so the join is left to the
    planner (sort-merge, or a broadcast that adaptive execution picks after
    measuring the aggregated side).
    """
    return master.join(counts, ENTITY_KEY, "left")


def rate_columns(counted: DataFrame) -> dict[str, Column]:
    imp = F.col("impressions")
    return {
        "ctr": safe_rate(F.col("page_views"), imp),
        "fav_rate": safe_rate(F.col("favorites"), imp),
        "inquiry_rate": safe_rate(F.col("inquiries"), imp),
    }


def add_rates_and_score(counted: DataFrame) -> DataFrame:
    """Rates from counts (NULL stays NULL) and the score over NULL-as-zero rates."""
    with_rates = counted.withColumns(rate_columns(counted))
    score = weighted_score([(F.col(name), w) for name, w in SCORE_WEIGHTS])
    return with_rates.withColumn("popularity_score", score)


def window_rates(
    master: DataFrame,
    search: DataFrame,
    pv: DataFrame,
    fav: DataFrame,
    as_of: date,
    lookback_days: int = 28,
    until: datetime | None = None,
) -> DataFrame:
    """Per master row: key and all count, rate and score columns (attributes too)."""
    counts = window_activity_counts(search, pv, fav, as_of, lookback_days, until)
    return add_rates_and_score(left_join_counts(master, counts))


def stamp_feature_rows(df: DataFrame, event_date: date, feature_timestamp: datetime) -> DataFrame:
    """Label rows with their day and feature time, in the daily table's columns."""
    stamped = df.withColumns(
        {"event_date": F.lit(event_date), "feature_timestamp": F.lit(feature_timestamp)}
    )
    return stamped.select(*PROPERTY_FEATURES_DAILY.fieldNames())


def compute_daily_features(
    master: DataFrame,
    search: DataFrame,
    pv: DataFrame,
    fav: DataFrame,
    as_of: date,
    lookback_days: int = 28,
    until: datetime | None = None,
) -> DataFrame:
    """One day of feature rows: one per master row, stamped 00:00 UTC of ``as_of``.

    The stamp is a label, not a leak-free cutoff: without ``until`` the window has
    no upper bound and later (even future-dated) events count.
    """
    master = master.select(ENTITY_KEY, *ATTRIBUTES)
    rated = window_rates(master, search, pv, fav, as_of, lookback_days, until)
    return stamp_feature_rows(rated, as_of, utc_midnight(as_of))
