"""Crime records as of an arrest, and the delays of their corrections. All rows are made up for the tests."""

import pytest

from blotter.plans import records, trends
from blotter.plans.prepared import CURRENT_CRIMES_SQL
from tests.conftest import assert_same_rows, duckdb_frame, spark_frame
from tests.lake import T, arrest, crime, make_lake


def test_record_at_arrest(spark):
    versions = [crime(1, arrest=False, description="first", updated_on=T(2024, 3, 7)), crime(1, description="second", updated_on=T(2024, 3, 20)),
                crime(1, description="third", updated_on=T(2024, 4, 1))]
    days = {10: "2024-03-05", 11: "2024-03-07", 12: "2024-03-19", 13: "2024-03-20", 14: "2025-01-01"}
    base = make_lake(spark, crime_reports=versions + versions[:1], arrest_records=[arrest(k, arrest_date=f"{day} 00:00:00") for k, day in days.items()])
    found = {r.cb_no: (r.version, r.description, r.arrest, r.shown_from) for r in records.case_record_at_arrest(spark, base).collect()}
    assert found == {10: (None, None, None, T(2024, 3, 20)), 11: (1, "first", False, T(2024, 3, 20)), 12: (1, "first", False, T(2024, 3, 20)),
                     13: (2, "second", True, T(2024, 3, 20)), 14: (3, "third", True, T(2025, 1, 1))}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_record_at_arrest_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = spark_frame(records.case_record_at_arrest(spark, base))
    assert_same_rows(found, duckdb_frame(base, records.CASE_RECORD_AT_ARREST_SQL))
    assert found.shown_from.notna().all()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_delay_sketches_stay_near_the_exact_ranks(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    found = trends.correction_delay_percentiles(spark, base, str(tmp_path)).collect()
    crimes = duckdb_frame(base, CURRENT_CRIMES_SQL).dropna(subset=["date"])
    delays = (crimes.updated_on - crimes.date).dt.total_seconds() / 86400
    months = crimes.date.dt.strftime("%Y-%m")
    assert {r.period for r in found} == {*months, *months.str[:4], "all"}
    for r in found:
        own = delays if r.period == "all" else delays[months.str.startswith(r.period)]
        assert r.n_rows == len(own) and r.p50_days <= r.p90_days <= r.p99_days
        for p, value in ((50, r.p50_days), (90, r.p90_days), (99, r.p99_days)):
            assert (own <= value + 1e-9).mean() >= (p - 1) / 100 and (own < value - 1e-9).mean() <= (p + 1) / 100
            assert own.min() - 1e-9 <= value <= own.max() + 1e-9
    assert spark.read.parquet(str(tmp_path / "delay_summaries")).count() == months.nunique()


def test_no_crimes_have_no_delays(spark):
    assert trends.correction_delay_percentiles(spark, make_lake(spark)).collect() == []
    negative = trends.correction_delay_percentiles(spark, make_lake(spark, crime_reports=[crime(1, date=T(2024, 6, 2), updated_on=T(2024, 6, 1))])).collect()
    assert [tuple(r) for r in negative] == [(period, 1, -1.0, -1.0, -1.0) for period in ("2024", "2024-06", "all")]
