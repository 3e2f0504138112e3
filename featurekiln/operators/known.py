"""The last known value of each feature, whatever day it is from.

What is known of a listing is, per feature, the newest day with a value and that value.  Two such states merge
by taking the newer day of each feature, so the state of a day follows from an earlier state and the days between.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekiln.operators.lookup import day_snapshots
from featurekiln.schemas import ENTITY_KEY, FEATURES


def known_values(features: DataFrame, as_of: date, after: date | None = None) -> DataFrame:
    """What the feature days up to ``as_of`` (and later than ``after``) tell of each listing.

    Returns the key, ``last_date`` and per feature a struct of day and value, NULL without any value.  Listing-days
    stored more than once contradict themselves and count for nothing.
    """
    day = F.col("event_date")
    wanted = features.where(day <= F.lit(as_of))
    if after is not None:
        wanted = wanted.where(day > F.lit(after))
    dated = lambda name: F.when(F.col(name).isNotNull(), F.struct(day.alias("day"), F.col(name).alias("value")))
    return day_snapshots(wanted).groupBy(ENTITY_KEY).agg(
        F.max(day).alias("last_date"), *[F.max(dated(name)).alias(name) for name in FEATURES]
    )


def merge_known(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Two states as one; of each feature the newer value stays."""
    names = [ENTITY_KEY, "last_date", *FEATURES]
    both = earlier.select(*names).unionByName(later.select(*names))
    return both.groupBy(ENTITY_KEY).agg(*[F.max(c).alias(c) for c in names[1:]])


def latest_values(known: DataFrame) -> DataFrame:
    """The plain values of a state: key, last_date and the seven registered features."""
    values: list[Column] = [F.col(f"{name}.value").alias(name) for name in FEATURES]
    return known.select(ENTITY_KEY, "last_date", *values)


def latest_known_features(features: DataFrame, as_of: date) -> DataFrame:
    """Every listing's last known value of each feature as of a day; one row may mix days."""
    return latest_values(known_values(features, as_of))
