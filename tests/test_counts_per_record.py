"""Streaming counts with a state entry for each record. All rows are made up for the tests."""

import random

from blotter.plans.incident_reports import incidents_by_district, incidents_by_year_month
from blotter.schemas import CRIME_REPORTS
from blotter.streaming.latest_counts import streaming_district_counts, streaming_monthly_counts
from tests.conftest import assert_same_rows, spark_frame
from tests.lake import T, crime, make_lake


def test_counts_equal_the_reports_after_every_delivery(spark, tmp_path):
    rng = random.Random(7)
    rows = [crime(rng.randrange(60), district=rng.choice([1, 2, 3, None]), arrest=rng.random() < 0.8, date=rng.choice([T(2024, 5, 1), T(2023, 5, 1), None]),
                  updated_on=T(2024, 6, 1, minute=k % 60, second=k // 60)) for k in range(240)]
    rng.shuffle(rows)
    base = make_lake(spark, crime_reports=rows[:80])
    for later in (rows[80:160], rows[160:] + rows[:10], []):
        for stream, report in ((streaming_district_counts, incidents_by_district), (streaming_monthly_counts, incidents_by_year_month)):
            found = stream(spark, base, lake_dir=str(tmp_path), buckets=None)
            expected = spark_frame(report(spark, base))
            assert_same_rows(spark_frame(found.select(*expected.columns)), expected)
        spark.createDataFrame(later, CRIME_REPORTS).coalesce(1).write.mode("append").parquet(f"{base}/crime_reports.parquet")
