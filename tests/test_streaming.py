"""Streaming jobs fed in increments equal their batch counterparts; reruns add nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blotter.plans import incident_reports, prepared
from blotter.streaming import enrichment, incremental, latest_counts
from tests.conftest import assert_same_rows, spark_frame


@pytest.fixture()
def deliveries(spark, sf001):
    """An empty delivery folder per table, plus a function that appends one increment."""
    base = tempfile.mkdtemp(prefix="blotter-deliveries-")
    spark.read.parquet(os.path.join(sf001, "area_indicators.parquet")).write.parquet(f"{base}/area_indicators.parquet")

    def deliver(name, df):
        df.write.mode("append").parquet(f"{base}/{name}.parquet")
    return base, deliver


def _split(df, column, n=3):
    """Split rows into n increments by a hash of the given column."""
    key = F.pmod(F.xxhash64(column), F.lit(n))
    return [df.filter(key == i) for i in range(n)]


def test_incremental_crime_landing_is_exactly_once(spark, sf001, deliveries):
    base, deliver = deliveries
    lake = tempfile.mkdtemp(prefix="blotter-lake-")
    crimes = spark.read.parquet(os.path.join(sf001, "crime_reports.parquet"))
    parts = _split(crimes, "updated_on")
    deliver("crime_reports", parts[0])
    first = incremental.crime_incremental_ingest(spark, base, lake).count()
    for part in parts[1:]:
        deliver("crime_reports", part)
    incremental.crime_incremental_ingest(spark, base, lake)
    final = incremental.crime_incremental_ingest(spark, base, lake)
    from blotter.operators.quality import crime_rules, passes
    expected = crimes.filter(passes(crime_rules()))
    assert 0 < first < final.count()
    assert_same_rows(spark_frame(final), spark_frame(expected))


def test_incremental_arrest_landing_is_exactly_once(spark, sf001, deliveries):
    base, deliver = deliveries
    lake = tempfile.mkdtemp(prefix="blotter-lake-")
    arrests = spark.read.parquet(os.path.join(sf001, "arrest_records.parquet"))
    for part in _split(arrests, "cb_no", 2):
        deliver("arrest_records", part)
        incremental.arrest_incremental_ingest(spark, base, lake)
    final = incremental.arrest_incremental_ingest(spark, base, lake)
    from blotter.operators.quality import arrest_rules, parse_arrest_times, passes
    expected = parse_arrest_times(arrests).filter(passes(arrest_rules()))
    assert_same_rows(spark_frame(final), spark_frame(expected))


def test_streaming_counts_follow_latest_versions(spark, sf001, deliveries):
    base, deliver = deliveries
    lake = tempfile.mkdtemp(prefix="blotter-lake-")
    crimes = spark.read.parquet(os.path.join(sf001, "crime_reports.parquet"))
    older = crimes.filter(F.col("updated_on") < F.lit("2024-01-01").cast("timestamp_ntz"))
    newer = crimes.filter(F.col("updated_on") >= F.lit("2024-01-01").cast("timestamp_ntz"))
    # Newer versions first, then the older ones (late deliveries must not win), then nothing.
    deliver("crime_reports", newer)
    latest_counts.streaming_district_counts(spark, base, lake)
    latest_counts.streaming_monthly_counts(spark, base, lake)
    deliver("crime_reports", older)
    districts = latest_counts.streaming_district_counts(spark, base, lake)
    months = latest_counts.streaming_monthly_counts(spark, base, lake)
    assert_same_rows(spark_frame(districts), spark_frame(incident_reports.incidents_by_district(spark, sf001)),
                     ordered=True)
    assert_same_rows(spark_frame(months), spark_frame(incident_reports.incidents_by_year_month(spark, sf001)),
                     ordered=True)


def test_streaming_counts_retract_superseded_versions(spark, sf001, deliveries):
    base, deliver = deliveries
    lake = tempfile.mkdtemp(prefix="blotter-lake-")
    crimes = spark.read.parquet(os.path.join(sf001, "crime_reports.parquet"))
    cut = F.lit("2024-06-01").cast("timestamp_ntz")
    deliver("crime_reports", crimes.filter(F.col("updated_on") < cut))
    latest_counts.streaming_district_counts(spark, base, lake)
    deliver("crime_reports", crimes.filter(F.col("updated_on") >= cut))
    districts = latest_counts.streaming_district_counts(spark, base, lake)
    assert_same_rows(spark_frame(districts), spark_frame(incident_reports.incidents_by_district(spark, sf001)),
                     ordered=True)


def test_streaming_enrichment_equals_batch_build(spark, sf001, deliveries):
    base, deliver = deliveries
    lake = tempfile.mkdtemp(prefix="blotter-lake-")
    crimes = spark.read.parquet(os.path.join(sf001, "crime_reports.parquet"))
    arrests = spark.read.parquet(os.path.join(sf001, "arrest_records.parquet"))
    # Arrests first, crimes later, in two increments each.
    a_parts, c_parts = _split(arrests, "cb_no", 2), _split(crimes, "updated_on", 2)
    deliver("arrest_records", a_parts[0])
    deliver("crime_reports", c_parts[0])
    enrichment.streaming_case_enrichment(spark, base, lake)
    deliver("arrest_records", a_parts[1])
    deliver("crime_reports", c_parts[1])
    got = enrichment.streaming_case_enrichment(spark, base, lake)
    assert_same_rows(spark_frame(got), spark_frame(prepared.enriched(spark, sf001)))


def test_bounded_micro_batches_give_the_same_counts(spark, sf001, deliveries):
    base, deliver = deliveries
    lake = tempfile.mkdtemp(prefix="blotter-lake-")
    crimes = spark.read.parquet(os.path.join(sf001, "crime_reports.parquet"))
    for part in _split(crimes, "updated_on", 4):
        deliver("crime_reports", part)
    districts = latest_counts.streaming_district_counts(spark, base, lake, max_files_per_trigger=1)
    assert_same_rows(spark_frame(districts), spark_frame(incident_reports.incidents_by_district(spark, sf001)),
                     ordered=True)
    assert len([p for p in os.listdir(f"{lake}/district_counts") if p.startswith("batch_id=")]) >= 4


def test_state_partitions_apply_to_the_query_only(spark, sf001, deliveries):
    base, deliver = deliveries
    lake = tempfile.mkdtemp(prefix="blotter-lake-")
    deliver("crime_reports", spark.read.parquet(os.path.join(sf001, "crime_reports.parquet")))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    districts = latest_counts.streaming_district_counts(spark, base, lake, state_partitions=4)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert_same_rows(spark_frame(districts), spark_frame(incident_reports.incidents_by_district(spark, sf001)),
                     ordered=True)
    state_dirs = [d for d in os.listdir(f"{lake}/_checkpoints/district_counts/state/0") if d.isdigit()]
    assert len(state_dirs) == 4
