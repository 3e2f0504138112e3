"""How far the distribution of each stored feature moves from one stored day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.operators.positions import running_totals
from featurekiln.schemas import FEATURES


def feature_drift(features: DataFrame) -> DataFrame:
    """Per stored day and feature: rows, nulls, and the distance to the stored day before.

    ``distance`` is the largest difference, over all values, between the two days' shares of values that are no larger
    (the Kolmogorov-Smirnov statistic): 0 for equal distributions, 1 for days that do not overlap.  It ignores
    NULLs, and is NULL if either day has nothing else or no earlier day is stored.  NaN stands above all values.

    Equal values are counted together first.  Every count then serves its own day and the next one, and the shares come
    from running totals over value ranges, so no day is sorted in one task.
    """
    key = ["event_date", "feature"]
    named = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURES])
    counts = features.select("event_date", F.inline(named)).groupBy(*key, "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = counts.groupBy(*key).agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls")
    )
    # One row per feature and stored day, so these windows grow with the calendar only.
    by_date = Window.partitionBy("feature").orderBy("event_date")
    filled = F.col("rows") - F.col("nulls")
    sizes = sizes.withColumns(
        {
            "previous_date": F.lag("event_date").over(by_date),
            "next_date": F.lead("event_date").over(by_date),
            "now_filled": filled,
            "before_filled": F.lag(filled).over(by_date),
        }
    )
    none = F.lit(0).cast("long")
    serves = F.array(
        F.struct(F.col("event_date"), F.col("n").alias("now"), none.alias("before")),
        F.struct(F.col("next_date").alias("event_date"), none.alias("now"), F.col("n").alias("before")),
    )
    both = counts.where("value is not null").join(sizes.select(*key, "next_date"), key).select("feature", "value", F.inline(serves))
    both = both.where("event_date is not null").groupBy(*key, "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    apart = F.abs(F.try_divide("now", "now_filled") - F.try_divide("before", "before_filled"))
    distances = running_totals(both, key, ["value"], ["now", "before"]).join(sizes, key).groupBy(*key).agg(F.max(apart).alias("distance"))
    return sizes.join(distances, key, "left").select(*key, "rows", "nulls", "previous_date", "distance")
