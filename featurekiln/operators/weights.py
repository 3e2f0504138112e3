"""Weights of the popularity score, learned from what visitors did next."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.functions.rates import SCORE_WEIGHTS, fill_missing_rate
from featurekiln.functions.timeutil import utc_midnight
from featurekiln.operators.window import INQUIRY_ACTION, trailing_window_filter
from featurekiln.runtime import checkpoint_root
from featurekiln.schemas import ENTITY_KEY

TERMS = ["intercept", *[name for name, _ in SCORE_WEIGHTS]]
MAX_STEPS = 100


def inquiry_examples(rows: DataFrame, fav: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """The rates of each feature row, NULL as 0, and ``inquired``: 1 if an inquiry followed in the ``days`` after ``as_of``."""
    start = utc_midnight(as_of + timedelta(days=1))
    later = trailing_window_filter(fav, start, start + timedelta(days=days)).where(F.col("action") == INQUIRY_ACTION)
    followed = later.select(ENTITY_KEY).distinct().withColumn("inquired", F.lit(1))
    return rows.join(followed, ENTITY_KEY, "left").select(
        *[fill_missing_rate(F.col(c)).alias(c) for c in TERMS[1:]], F.coalesce("inquired", F.lit(0)).alias("inquired")
    )


def _evaluate(groups: DataFrame, weights: np.ndarray, penalty: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss with the penalty, its gradient and its second derivatives, in one pass."""
    x = [F.lit(1.0), *[F.col(c) for c in TERMS[1:]]]
    z = sum((F.lit(float(w)) * c for w, c in zip(weights[1:], x[1:])), F.lit(float(weights[0])))
    p = 1 / (1 + F.exp(-z))
    loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - F.col("inquired") * z
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    mean = lambda value: F.sum(F.col("n") * value) / F.sum("n")
    # 1 - p would lose all digits of a tiny remainder.
    curvature = p / (1 + F.exp(z))
    sums = groups.agg(mean(loss), *[mean((p - F.col("inquired")) * c) for c in x], *[mean(curvature * x[i] * x[j]) for i, j in pairs]).first()
    second = np.zeros((len(x), len(x)))
    for (i, j), value in zip(pairs, sums[1 + len(x) :]):
        second[i, j] = second[j, i] = value
    shrink = np.array([0.0, *[penalty] * (len(x) - 1)])
    return sums[0] + (shrink * weights**2).sum() / 2, np.array(sums[1 : 1 + len(x)]) + shrink * weights, second + np.diag(shrink)


def fit_weights(examples: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Logistic regression of ``inquired`` on the three rates: one row per term with its weight.

    The weights minimise the mean log loss plus ``penalty / 2`` times the sum of the squared rate weights; the intercept
    is free, so the mean prediction equals the share of listings inquired about.  Equal examples are counted once;
    every Newton step is one aggregation over them, and only its 15 sums reach the driver.

    Raises ValueError if all examples have the same outcome, or if there are none: no finite intercept fits them.
    """
    spark = examples.sparkSession
    checkpoint_root(spark)
    groups = examples.groupBy(*examples.columns).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    share = groups.agg(F.sum(F.col("n") * F.col("inquired")) / F.sum("n")).first()[0]
    if share is None or share in (0, 1):
        raise ValueError("the weights need examples both with and without an inquiry")
    weights = np.array([np.log(share / (1 - share)), 0.0, 0.0, 0.0])
    loss, gradient, second = _evaluate(groups, weights, penalty)
    for _ in range(MAX_STEPS):
        step = np.linalg.solve(second, gradient)
        if np.abs(step).max() <= 1e-10 * max(1.0, np.abs(weights).max()):
            break
        # A full step may overshoot far from the minimum; near it, rounding decides which loss is smaller.
        size, expected = 1.0, gradient @ step
        while (trial := _evaluate(groups, weights - size * step, penalty))[0] > loss - 1e-4 * size * expected + 1e-14 and size > 1e-6:
            size /= 2
        weights, (loss, gradient, second) = weights - size * step, trial
    else:
        raise ArithmeticError(f"the weights did not settle within {MAX_STEPS} steps")
    return spark.createDataFrame([(t, float(w)) for t, w in zip(TERMS, weights)], "term string, weight double")
