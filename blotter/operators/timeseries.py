"""Gap-free calendars and centred moving means over aggregated counts.

Counting happens first (a distributed aggregation over the fact rows); the
calendar and the moving window then run over one row per key and period, whose
number is bounded by the calendar span times the number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import month_start


def monthly_counts(df: DataFrame, time_col: str, keys: list[str] | tuple = (), out: str = "incident_count",
                   fill_gaps: bool = True, label: str = "end") -> DataFrame:
    """Rows per key and calendar month, optionally on a gap-free calendar.

    With ``fill_gaps`` each key gets every month from its earliest to its latest
    month, empty months counting 0. ``label`` names the month by its first day
    ('start') or its last day ('end'), in a ``date`` column.
    """
    keys = list(keys)
    counts = (df.filter(F.col(time_col).isNotNull())
              .groupBy(*keys, month_start(time_col).alias("_month"))
              .agg(F.count(F.lit(1)).alias(out)))
    if fill_gaps:
        span = counts.groupBy(*keys).agg(F.min("_month").alias("_lo"), F.max("_month").alias("_hi"))
        grid = span.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_month"))
        counts = (grid.join(counts, [*keys, "_month"], "left")
                  .select(*keys, "_month", F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out)))
    date = F.last_day("_month") if label == "end" else F.col("_month")
    return counts.select(*keys, date.alias("date"), out)


def centered_mean(df: DataFrame, value: str, order: str, keys: list[str] | tuple = (), out: str = "smoothed",
                  radius: int = 1) -> DataFrame:
    """Mean of each row and its ``radius`` neighbours on both sides; NULL near the ends.

    The input must be gap-free along ``order`` within each key (see
    ``monthly_counts``). A row whose window is not complete gets NULL.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-radius, radius)
    full = 2 * radius + 1
    return df.withColumn(out, F.when(F.count(value).over(w) == full, F.avg(value).over(w)))


def daily_calendar_counts(df: DataFrame, time_col: str) -> DataFrame:
    """Rows per calendar day from the earliest to the latest day, gaps as 0."""
    counts = (df.filter(F.col(time_col).isNotNull())
              .groupBy(F.to_date(time_col).alias("day")).agg(F.count(F.lit(1)).alias("n")))
    span = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return grid.join(counts, "day", "left").select("day", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def weekly_counts(df: DataFrame, time_col: str, keys: list[str], out: str = "incident_count") -> DataFrame:
    """Rows per key and week (``week_start`` is its Monday), gaps as 0.

    Each key's calendar starts with its first week; all end with the latest week of any key.
    """
    counts = (df.filter(F.col(time_col).isNotNull()).groupBy(*keys, F.trunc(F.to_date(time_col), "week").alias("week_start"))
              .agg(F.count(F.lit(1)).alias(out)))
    last = counts.agg(F.max("week_start")).scalar()
    grid = (counts.groupBy(*keys).agg(F.min("week_start").alias("_first")).withColumn("_last", last)
            .select(*keys, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week_start")))
    return grid.join(counts, [*keys, "week_start"], "left").select(
        *keys, "week_start", F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out))
