"""Error metrics as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_log_error(actual: Column, predicted: Column) -> Column:
    """(ln(1 + actual) - ln(1 + predicted))^2 for one pair."""
    return F.pow(F.log1p(actual) - F.log1p(predicted), 2)


def rmsle(actual: Column, predicted: Column) -> Column:
    """Root mean squared log error over the rows of a group (NULL for no rows)."""
    return F.sqrt(F.avg(squared_log_error(actual, predicted)))


def guarded_rmsle(actual: Column, predicted: Column) -> list[Column]:
    """n, n_invalid and rmsle, where rmsle is NULL if any value is below 0.

    A negative level has no log error; instead of failing the whole job the
    group is reported with its invalid count and no score.
    """
    invalid = (predicted < 0) | (actual < 0)
    n_invalid = F.sum(F.when(invalid, 1).otherwise(0)).cast("long")
    return [
        F.count(F.lit(1)).alias("n"),
        n_invalid.alias("n_invalid"),
        F.when(n_invalid == 0, rmsle(actual, predicted)).alias("rmsle"),
    ]
