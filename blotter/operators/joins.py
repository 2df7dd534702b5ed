"""Joins of the case model: crimes to arrests, and cases to area indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def crime_arrest_pairs(crimes: DataFrame, arrests: DataFrame, on: str = "case_number") -> DataFrame:
    """Inner equi-join: one row per crime and arrest sharing the exact key.

    No de-duplication and no date condition: 2 crimes and 3 arrests of one case give
    6 rows. Heavily repeated keys are split by AQE's skew-join handling.
    """
    crime_cols = [c for c in crimes.columns if c != on]
    arrest_cols = [c for c in arrests.columns if c != on]
    c, a = crimes.alias("c"), arrests.alias("a")
    return (c.join(a, F.col(f"c.{on}") == F.col(f"a.{on}"), "inner")
            .select(F.col(f"c.{on}").alias(on), *[F.col(f"c.{x}") for x in crime_cols],
                    *[F.col(f"a.{x}") for x in arrest_cols]))


def attach_indicators(cases: DataFrame, indicators: DataFrame, key: str = "community_area") -> DataFrame:
    """Left join cases to the per-area indicators; unmatched cases keep NULLs.

    The key column comes first, then the case columns, then the indicator columns.
    Indicators without a key (the citywide row) match nothing. Spark broadcasts the
    indicators while their size in bytes is under its broadcast threshold.
    """
    dim = indicators.filter(F.col(key).isNotNull())
    case_cols = [c for c in cases.columns if c != key]
    dim_cols = [c for c in dim.columns if c != key]
    return cases.join(dim, key, "left").select(key, *case_cols, *dim_cols)


def pair_counts(left: DataFrame, right: DataFrame, on: str, left_keys: list[str],
                right_keys: list[str], out: str = "pairs", by_key: bool = False,
                right_distinct: str | None = None) -> DataFrame:
    """Number of join pairs per (left_keys, right_keys), without materialising pairs.

    Each side is first aggregated to one row per join key and attribute
    combination (with map-side partial aggregation, so a key holding a third of all
    rows collapses before the shuffle); the aggregates are joined and their counts
    multiplied. The result equals grouping the inner join on ``on`` by the keys and
    counting rows. With ``by_key`` the join key is kept as a grouping column too.
    With ``right_distinct`` the right side counts distinct values of that column
    instead of rows (repeated deliveries of one record count once); this stays a
    hash aggregation, unlike de-duplicating whole rows first.
    """
    lc = left.groupBy(on, *left_keys).agg(F.count(F.lit(1)).alias("_nl"))
    right_count = F.count_distinct(right_distinct) if right_distinct else F.count(F.lit(1))
    rc = right.groupBy(on, *right_keys).agg(right_count.alias("_nr"))
    joined = lc.join(rc, on, "inner")
    keys = ([on] if by_key else []) + list(left_keys) + list(right_keys)
    return (joined.groupBy(*keys)
            .agg(F.sum(F.col("_nl") * F.col("_nr")).cast("bigint").alias(out)))
