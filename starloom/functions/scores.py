"""Numeric helpers for prediction scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, log, rint


def deterministic_sum(value: Column) -> Column:
    """Sum in fixed point with nine decimal places.

    Unlike a sum of doubles, the result is independent of row order. Large values can overflow.
    """
    return F.sum(rint(value * 1e9).cast("bigint")) / 1e9


def logit(probability: Column) -> Column:
    return log(probability / (1 - probability))


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
