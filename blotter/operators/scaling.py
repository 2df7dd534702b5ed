"""Scaling of aggregated counts for display."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minmax_scale(df: DataFrame, value: str, out: str = "scaled") -> DataFrame:
    """``(x - min) / (max - min)`` over all rows; NULL everywhere when all are equal.

    min and max are scalar subqueries, computed once by a distributed aggregation.
    """
    lo = df.select(F.min(value)).scalar()
    hi = df.select(F.max(value)).scalar()
    return df.withColumn(out, F.try_divide((F.col(value) - lo).cast("double"), (hi - lo).cast("double")))


def share_pct(df: DataFrame, value: str, out: str = "pct", digits: int = 1) -> DataFrame:
    """Percent share of each row in the column total, rounded half away from zero."""
    total = df.select(F.sum(value)).scalar()
    return df.withColumn(out, F.round(F.try_divide(100.0 * F.col(value), total.cast("double")), digits))
