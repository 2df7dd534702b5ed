"""Data-quality profiles; each scans its table once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import is_finite_number_text


def null_counts_wide(df: DataFrame) -> DataFrame:
    """One row: per column, the number of rows where it is NULL."""
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])


def null_counts_long(df: DataFrame, label: str = "columnLabel", value: str = "NullCounts") -> DataFrame:
    """One row per column with its NULL count, most first, then by name."""
    wide = null_counts_wide(df)
    return wide.unpivot([], df.columns, label, value).orderBy(F.col(value).desc(), F.col(label).asc())


def column_kinds(df: DataFrame) -> DataFrame:
    """Profile every column by value: filled count, numeric count and kind.

    A column is 'numeric' when every filled value's text is a finite decimal number
    and there is at least one; otherwise 'categorical'. Rows follow table order.
    """
    aggs = []
    for c in df.columns:
        aggs.append(F.count(F.col(c)).alias(f"{c}__filled"))
        text = F.col(c).cast("string")
        aggs.append(F.count_if(F.col(c).isNotNull() & is_finite_number_text(text)).alias(f"{c}__numeric"))
    wide = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column"), F.lit(types[c]).alias("declared_type"),
                 F.col(f"{c}__filled").cast("bigint").alias("n_non_null"),
                 F.col(f"{c}__numeric").cast("bigint").alias("n_numeric"))
        for i, c in enumerate(df.columns)])
    out = wide.select(F.inline(rows))
    kind = F.when((F.col("n_numeric") == F.col("n_non_null")) & (F.col("n_numeric") > 0), "numeric") \
        .otherwise("categorical")
    return out.orderBy("pos").select("column", "declared_type", "n_non_null", "n_numeric", kind.alias("kind"))


def distinct_count_with_null(df: DataFrame, column: str, out: str = "n_distinct") -> DataFrame:
    """Exact number of distinct values, NULL counting as one value when present."""
    return df.agg((F.count_distinct(column) + F.coalesce(F.max(F.col(column).isNull().cast("int")), F.lit(0)))
                  .cast("bigint").alias(out))
