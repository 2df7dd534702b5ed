"""Raw tables of the lake, read under their fixed schemas.

A lake folder holds one Parquet dataset per table, named ``{table}.parquet``.
Reading under the declared schema prunes columns and pushes filters into the
scan, and fails loudly on a type change instead of re-inferring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.schemas import RAW_TABLES
from blotter.session import run_dir


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table of the lake under its fixed schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(base_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back, so that what follows neither
    repeats its work nor depends on the executors that did it."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
