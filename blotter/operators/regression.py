"""Least-squares fits whose sums Spark builds; only a matrix as wide as the features reaches the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.spatial import finite

# Shares of variance below this are rounding: the features that they tell apart depend on each other.
DEPENDENT = 1e-10


def add_fitted(df: DataFrame, target: str, features: list[str], out: str = "fitted") -> DataFrame:
    """Add the value of a linear fit (with intercept) of ``target`` on all ``features`` together.

    Rows with a NULL or non-finite feature take no part and get NULL. So do all rows when there are
    fewer than two more than features, as any target would then be matched. Features may depend
    on each other. Reads ``df`` three times; store it before if it is costly.
    """
    whole = ~F.exists(F.array(*(finite(f) for f in features)), lambda known: ~known)
    rows = df.filter(whole).select(F.col(target).cast("double").alias("_y"), *(F.col(f).cast("double").alias(f) for f in features))
    first = rows.agg(F.count(F.lit(1)), F.avg("_y"), *(F.avg(f) for f in features), *(F.stddev_pop(f) for f in features)).first()
    count, level, means, spreads = first[0], first[1], first[2:2 + len(features)], first[2 + len(features):]
    if count < len(features) + 2:
        return df.withColumn(out, F.lit(None).cast("double"))
    # In units of their own spread, features weigh the same whatever they are measured in; constant ones explain nothing.
    scaled = [(F.col(f).cast("double") - mean) / spread for f, mean, spread in zip(features, means, spreads) if spread > 1e-12 * abs(mean)]
    if not scaled:
        return df.withColumn(out, F.when(whole, F.lit(level)))
    moments = rows.agg(*(F.avg(a * b) for a in scaled for b in [*scaled, F.col("_y") - level])).first()
    table = np.array(moments, float).reshape(len(scaled), len(scaled) + 1)
    weights = np.linalg.pinv(table[:, :-1], rcond=DEPENDENT, hermitian=True) @ table[:, -1]
    return df.withColumn(out, F.when(whole, sum((x * float(w) for x, w in zip(scaled, weights)), F.lit(level))))
