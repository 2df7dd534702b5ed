"""Current records split by a hash of their key, so that a merge rewrites only what it changes.

A table is a folder of versions like those of ``versioned``, but each version holds only the
parts that its merge touched: ``version=000007/part=0012-of-0064``. A reader takes every part
from the newest finished version that has it. Nothing stored is overwritten or removed. The
first merge fixes the number of parts. One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.versions import latest_version, merge_latest, newer_versions
from blotter.sources.versioned import child_folders, list_versions, next_version_path, path_exists

PART = "_part"
PARTS = 64


def part_of(key: str, parts: int) -> Column:
    return F.format_string(f"%04d-of-{parts:04d}", F.pmod(F.xxhash64(key), F.lit(parts)))


def part_paths(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The folder that holds each part now. There are at most as many as the table has parts."""
    found: dict[str, str] = {}
    for version in reversed(list_versions(spark, table_dir)):
        path = f"{table_dir.rstrip('/')}/{version}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            for name in child_folders(spark, path, f"{PART}="):
                found.setdefault(name.removeprefix(f"{PART}="), f"{path}/{name}")
    return found


def read_parts(spark: SparkSession, table_dir: str, schema: StructType, parts: set[str] | None = None) -> DataFrame | None:
    """The table's current records, or those of some parts; None before the first merge."""
    paths = part_paths(spark, table_dir)
    chosen = [path for part, path in sorted(paths.items()) if parts is None or part in parts]
    if not paths:
        return None
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)


def merge_parts(spark: SparkSession, table_dir: str, updates: DataFrame, schema: StructType, key: str = "id",
                version: str = "updated_on", parts: int = PARTS, seed: DataFrame | None = None, one_version: bool = False) -> DataFrame:
    """Take newer versions of records into the table and return it as it is then.

    Only parts with a new or newer record are read whole and written again; without any,
    nothing is written. Choose ``parts`` on the first merge so that a part holds about a gigabyte.
    That merge also takes the records of ``seed``, in any number of versions. Say ``one_version``
    if no key comes twice in ``updates``, which spares the first merge a shuffle.
    """
    stored = part_paths(spark, table_dir)
    if stored:
        parts = int(next(iter(stored)).split("-of-")[1])
    updates = updates.filter(F.col(key).isNotNull()).select(*schema.fieldNames())
    current = read_parts(spark, table_dir, schema)
    if current is None:
        if seed is not None:
            updates = merge_latest(seed.select(*schema.fieldNames()), updates, key, version)
        elif not one_version:
            updates = latest_version(updates, key, version)
    else:
        newer = newer_versions(current, updates, key, version)
        touched = {row[0] for row in newer.select(part_of(key, parts)).distinct().collect()}
        if not touched:
            return current
        updates = updates.filter(part_of(key, parts).isin(touched))
        updates = merge_latest(read_parts(spark, table_dir, schema, touched), updates, key, version)
    # Rebalancing gives each part files of a good size, however large or small it is.
    (updates.withColumn(PART, part_of(key, parts)).hint("rebalance", PART)
     .write.partitionBy(PART).mode("errorifexists").parquet(next_version_path(spark, table_dir)))
    merged = read_parts(spark, table_dir, schema)
    return updates if merged is None else merged
