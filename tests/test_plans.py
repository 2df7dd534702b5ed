"""Physical plans: broadcasts, top-k, partial limits, pushdown and no Python in reports."""

import pytest

from blotter.plans import case_reports, incident_reports, indicator_reports, prepared, records, trends


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_join_broadcasts_the_dimension(spark, sf001):
    text = plan(prepared.enriched(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_top_k_keeps_only_k_rows_per_partition(spark, sf001):
    assert "TakeOrderedAndProject" in plan(case_reports.top_crime_types(spark, sf001))


def test_version_dedup_limits_before_the_shuffle(spark, sf001):
    text = plan(prepared.current_crimes(spark, sf001))
    assert "WindowGroupLimit" in text


def test_arrest_filters_reach_the_scan(spark, sf001):
    df = prepared.arrests(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(case_number)" in text


def test_pair_reports_aggregate_by_hash(spark, sf001):
    df = case_reports.cases_by_district(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in text and "HashAggregate" in text


@pytest.mark.parametrize("fn", [case_reports.cases_by_district, case_reports.avg_hardship_by_district,
                                incident_reports.incidents_by_weekday, trends.smoothed_monthly_by_type,
                                indicator_reports.district_profile, records.unmatched_arrests_by_year])
def test_reports_run_without_python(spark, sf001, fn):
    text = plan(fn(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text and "FlatMapGroupsInPandas" not in text


def test_indicators_are_broadcast_by_size(spark, sf001):
    # Both sides of the join have a size that Spark knows before it runs.
    from blotter.plans.prepared import enriched
    assert "BroadcastHashJoin" in plan(enriched(spark, sf001))
