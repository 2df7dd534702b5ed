"""Versioned folders and append-only loads replace data without deleting it."""

from blotter.operators.batches import current_batches, land_batches
from blotter.sources.versioned import latest_version_path, new_load_id, next_version_path


def test_versions_count_up_and_latest_wins(spark, tmp_path):
    table = str(tmp_path / "table")
    assert latest_version_path(spark, table) is None
    first = next_version_path(spark, table)
    spark.range(3).write.parquet(first)
    second = next_version_path(spark, table)
    assert first.endswith("version=000001") and second.endswith("version=000002")
    spark.range(5).write.parquet(second)
    assert latest_version_path(spark, table) == second
    assert spark.read.parquet(first).count() == 3


def test_newest_load_per_key_is_current(spark, tmp_path):
    path = str(tmp_path / "landed")
    schema = "id long, window_id long"
    land_batches(spark.createDataFrame([(1, 1), (2, 1), (3, 2)], schema), path, "window_id", new_load_id())
    land_batches(spark.createDataFrame([(4, 1)], schema), path, "window_id", new_load_id())
    land_batches(spark.createDataFrame([], schema), path, "window_id", new_load_id())
    verified = spark.read.parquet(path).select("window_id", "load_id")
    current = current_batches(spark, path, verified, spark.createDataFrame([], schema).schema, "window_id")
    assert sorted(tuple(r) for r in current.collect()) == [(3, 2), (4, 1)]
    assert spark.read.parquet(path).count() == 4
