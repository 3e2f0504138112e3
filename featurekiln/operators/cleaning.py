"""Cleaning of raw activity logs before features are built from them."""

from __future__ import annotations

import string
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekiln.operators.window import FAVORITE_ACTION, INQUIRY_ACTION

#: White space that may surround an action: spaces, tabs, line breaks and the ideographic space.
SPACES = " \t\r\n\x0b\x0c\u3000"


def mended_action(action: Column) -> Column:
    """A counted action written in another case or with white space around it becomes the exact word; others stay."""
    plain = F.translate(F.btrim(action, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain.isin(FAVORITE_ACTION, INQUIRY_ACTION), plain).otherwise(action)


def split_future_rows(log: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame]:
    """Rows up to ``now``, and those dated later."""
    later = F.col("timestamp") > F.lit(now)
    return log.where(~later), log.where(later)


def mended_log(log: DataFrame) -> DataFrame:
    """The log with its actions, if it has any, mended."""
    return log.withColumn("action", mended_action(F.col("action"))) if "action" in log.columns else log
