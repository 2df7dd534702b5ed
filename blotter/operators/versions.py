"""Record versions: reduce delivered rows to the current version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | list[str] = "id", version: str = "updated_on") -> DataFrame:
    """Keep, per key, the row with the greatest version column.

    Rows that share key and version must be identical, so which copy survives does
    not matter. Spark plans ``row_number() == 1`` with a partial group limit before
    the shuffle, so repeated deliveries of one record collapse on the map side
    and a much-repeated record never piles up in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def merge_latest(current: DataFrame, updates: DataFrame, key: str = "id", version: str = "updated_on") -> DataFrame:
    """Upsert ``updates`` into ``current`` by key, keeping the newest version.

    When a current row and an update carry the same version the current row stays;
    updates without a key are discarded. Merging the same updates twice changes
    nothing.
    """
    cols = current.columns
    stored = current.select(*cols, F.lit(0).alias("_side"))
    incoming = updates.filter(F.col(key).isNotNull()).select(*cols, F.lit(1).alias("_side"))
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last(), F.col("_side").asc())
    return (stored.unionByName(incoming)
            .withColumn("_merge_rank", F.row_number().over(w))
            .filter("_merge_rank = 1")
            .select(*cols))


def newer_versions(current: DataFrame, updates: DataFrame, key: str = "id", version: str = "updated_on") -> DataFrame:
    """(key, version) of the updates that ``merge_latest`` would take: of a new key, or later than the stored row."""
    stored = current.select(key, F.col(version).alias("_stored"), F.lit(True).alias("_known"))
    later = F.col("_known").isNull() | (F.col(version) > F.col("_stored")) | (F.col("_stored").isNull() & F.col(version).isNotNull())
    return updates.filter(F.col(key).isNotNull()).select(key, version).join(stored, key, "left").filter(later).select(key, version)
