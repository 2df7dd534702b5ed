"""Sorting, top-k and ranking with explicit, partition-independent tie-breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, keys: list[str]) -> list[Column]:
    return [F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]]


def sort_desc(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Largest measure first; ties by the keys ascending, NULL keys last."""
    return df.orderBy(*_order(measure, list(keys)))


def top_k(df: DataFrame, measure: str, k: int, *keys: str) -> DataFrame:
    """The k rows with the largest measure; ties at the cut go to the smaller key.

    Sort and limit stay adjacent so Spark plans a ``TakeOrderedAndProject``: each
    partition keeps its own k best rows and only those reach the final merge.
    """
    return df.orderBy(*_order(measure, list(keys))).limit(k)


def ordinal_sort(df: DataFrame, column: str, order: list[str]) -> DataFrame:
    """Sort by a given category order; values not in the list go last."""
    position = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(column))
    return df.orderBy(F.nullif(position, F.lit(0)).asc_nulls_last(), F.col(column).asc_nulls_last())


def competition_rank(measure: str) -> Column:
    """1 + number of rows with a larger measure (ties share a rank, gaps follow).

    An unpartitioned window: use it only on an already aggregated table of bounded
    size, such as one row per community area.
    """
    return F.rank().over(Window.orderBy(F.col(measure).desc()))


def limit_rows(df: DataFrame, n: int, *order: str) -> DataFrame:
    """Any n rows as a preview; with ``order`` columns the same n rows every run."""
    return (df.orderBy(*[F.col(c).asc_nulls_last() for c in order]) if order else df).limit(n)
