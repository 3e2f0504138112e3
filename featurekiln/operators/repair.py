"""Settling listing-days that are stored more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.schemas import DOUBLE_FEATURES, ENTITY_KEY, PROPERTY_FEATURES_DAILY

PAIR = ["event_date", ENTITY_KEY]


def repeated_pairs(features: DataFrame) -> DataFrame:
    """(event_date, property_id) of every listing-day with more than one row."""
    return features.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select(*PAIR)


def settle_repeats(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (settled, unsettled): one row per listing-day, and all rows of those where nothing says which is right.

    Exact copies count as one row, and of different rows the one with the newest feature_timestamp stays (NULL is
    the oldest).  If different rows share the newest feature_timestamp, the listing-day is unsettled.
    """
    columns = PROPERTY_FEATURES_DAILY.fieldNames()
    # As text, doubles are equal only if they are identical, 0.0 and -0.0 apart.
    texts = {f"_{c}": F.col(c).cast("string") for c in [*DOUBLE_FEATURES, "popularity_score"]}
    different = features.select(*columns).withColumns(texts).dropDuplicates([c for c in columns if f"_{c}" not in texts] + list(texts))
    time = F.coalesce(F.unix_micros("feature_timestamp"), F.lit(-(2**63)))
    values = [c for c in columns if c not in PAIR]
    at_a_time = different.groupBy(*PAIR, time.alias("_time")).agg(F.count(F.lit(1)).alias("rows"), *[F.first(c).alias(c) for c in values])
    newest = at_a_time.groupBy(*PAIR).agg(F.max_by(F.struct("rows", *values), "_time").alias("newest"))
    settled = newest.where(F.col("newest.rows") == 1).select(*PAIR, *[f"newest.{c}" for c in values]).select(*columns)
    open_pairs = newest.where(F.col("newest.rows") > 1).select(*PAIR)
    return settled, features.select(*columns).join(open_pairs, PAIR, "left_semi")
