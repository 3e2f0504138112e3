"""Rates and the popularity score.

A rate is NULL, not zero, when its numerator is NULL or its denominator is NULL or
zero.  Only the score treats a NULL rate as zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the popularity score, in summation order: ctr, fav_rate, inquiry_rate.
SCORE_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("ctr", 0.4),
    ("fav_rate", 0.2),
    ("inquiry_rate", 0.2),
)


def safe_rate(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as DOUBLE; NULL for a NULL input or a zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def fill_missing_rate(rate: Column) -> Column:
    return F.coalesce(rate, F.lit(0.0))


def weighted_score(weights: Sequence[tuple[Column, float]]) -> Column:
    """Sum of weight times rate, NULL rates as 0, added left to right; never NULL."""
    total: Column | None = None
    for rate, weight in weights:
        term = F.lit(float(weight)) * fill_missing_rate(rate)
        total = term if total is None else total + term
    if total is None:
        return F.lit(0.0)
    return total
