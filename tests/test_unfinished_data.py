"""What was not written or served to its end is never taken for whole."""

import pytest

from blotter.plans import ingest, lake
from blotter.schemas import StructType
from blotter.sources.paged_service import PagedServiceReader, PageRange
from blotter.sources.versioned import latest_version_path, next_version_path
from blotter.streaming import latest_counts
from tests.lake import T, crime, make_lake


def test_interrupted_version_is_skipped_but_numbered(spark, tmp_path):
    table = str(tmp_path / "table")
    spark.range(3).write.parquet(next_version_path(spark, table))
    (tmp_path / "table" / "version=000002").mkdir()
    assert latest_version_path(spark, table).endswith("version=000001")
    assert next_version_path(spark, table).endswith("version=000003")


def reader(answer):
    schema = StructType().add("id", "string")
    return PagedServiceReader(schema, {"url": "u", "order": "id", "retries": "0", "page_size": "2"}, answer)


def test_missing_count_fails():
    with pytest.raises(RuntimeError, match="how many"):
        reader(lambda request: []).partitions()


def test_early_empty_page_fails():
    scan = reader(lambda request: [{"count": "5"}] if request["count"] else [])
    scan.partitions()
    with pytest.raises(RuntimeError, match="is empty"):
        list(scan.read(PageRange(0, 2)))


def test_loads_without_a_manifest_row_are_not_read(spark, tmp_path):
    base, lake_dir = make_lake(spark, crime_reports=[crime(i) for i in range(5)]), str(tmp_path)
    ingest.crime_window_ingest(spark, base, lake_dir=lake_dir)
    stored = spark.read.parquet(f"{lake_dir}/landed/crimes")
    # Made-up partial load for the test: one row, later than the verified one.
    stored.limit(1).drop("load_id").selectExpr("*", "'99999999' AS load_id").write.mode("append").partitionBy(
        "window_id", "load_id").parquet(f"{lake_dir}/landed/crimes")
    assert ingest.landed_batches(spark, lake_dir, "crimes").count() == 5


def test_window_loads_and_backfills_share_a_lake(spark, tmp_path):
    windows = [(1, "crimes", T(2024, 1, 1), T(2024, 12, 31), None)]
    base, lake_dir = make_lake(spark, crime_reports=[crime(i) for i in range(5)], ingest_windows=windows), str(tmp_path)
    ingest.crime_window_ingest(spark, base, lake_dir=lake_dir)
    ingest.crime_yearly_backfill(spark, base, lake_dir=lake_dir)
    current = ingest.landed_batches(spark, lake_dir, "crimes")
    assert current.count() == 10 and current.filter("id IS NULL").count() == 0


def test_unreadable_page_fails_the_fetch(spark):
    # Made-up service pages for the test: the body of the first was cut off.
    pages = [(1, 5, 0, T(2024, 1, 1), 200, '[{"id": "1"'), (2, 5, 1000, T(2024, 1, 1), 200, "[]")]
    with pytest.raises(Exception, match="missing page"):
        lake.crime_page_fetch(spark, make_lake(spark, crime_pages=pages)).collect()


def test_stream_keeps_its_bucket_count_and_may_start_empty(spark, tmp_path):
    empty = latest_counts.streaming_monthly_counts(spark, make_lake(spark), lake_dir=str(tmp_path / "empty"), buckets=4)
    assert empty.count() == 0
    base, lake_dir = make_lake(spark, crime_reports=[crime(1), crime(2)]), str(tmp_path / "lake")
    assert latest_counts.streaming_district_counts(spark, base, lake_dir, buckets=4).first()["count"] == 2
    with pytest.raises(ValueError, match="4 buckets"):
        latest_counts.streaming_district_counts(spark, base, lake_dir, buckets=8)
    assert latest_counts.streaming_district_counts(spark, base, lake_dir, buckets=4).first()["count"] == 2
