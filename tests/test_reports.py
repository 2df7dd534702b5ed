"""Exploratory, trend, indicator, profile and record reports against reference SQL."""

import pytest

from blotter.plans import incident_reports as ir
from blotter.plans import indicator_reports as ind
from blotter.plans import ingest, lake, prepared, profiles, records, trends
from blotter.streaming import incremental
from tests.conftest import assert_same_rows, duckdb_frame, spark_frame

ORDERED = [
    (ir.incidents_by_type, ir.INCIDENTS_BY_TYPE_SQL),
    (ir.incidents_by_community_area, ir.INCIDENTS_BY_COMMUNITY_AREA_SQL),
    (ir.incidents_by_district, ir.INCIDENTS_BY_DISTRICT_SQL),
    (ir.incidents_by_year_month, ir.INCIDENTS_BY_YEAR_MONTH_SQL),
    (ir.incidents_by_year_month_weekday, ir.INCIDENTS_BY_YEAR_MONTH_WEEKDAY_SQL),
    (ir.incidents_by_weekday, ir.INCIDENTS_BY_WEEKDAY_SQL),
    (ir.incidents_by_month_of_year, ir.INCIDENTS_BY_MONTH_OF_YEAR_SQL),
    (ir.top_arrest_races, ir.TOP_ARREST_RACES_SQL),
    (ir.top_charge_types, ir.TOP_CHARGE_TYPES_SQL),
    (ir.arrests_by_year_month, ir.ARRESTS_BY_YEAR_MONTH_SQL),
    (ir.log_monthly_arrests, ir.LOG_MONTHLY_ARRESTS_SQL),
    (ir.count_labels, ir.COUNT_LABELS_SQL),
    (ir.district_count_scaled, ir.DISTRICT_COUNT_SCALED_SQL),
    (ir.top_type_share, ir.TOP_TYPE_SHARE_SQL),
    (trends.monthly_resample_by_district, trends.MONTHLY_RESAMPLE_BY_DISTRICT_SQL),
    (trends.smoothed_monthly_by_type, trends.SMOOTHED_MONTHLY_BY_TYPE_SQL),
    (trends.weekend_vs_workday, trends.WEEKEND_VS_WORKDAY_SQL),
    (trends.late_arrival_profile, trends.LATE_ARRIVAL_PROFILE_SQL),
    (ind.area_crime_vs_indicators, ind.AREA_CRIME_VS_INDICATORS_SQL),
    (ind.indicator_correlation, ind.INDICATOR_CORRELATION_SQL),
    (ind.district_profile, ind.DISTRICT_PROFILE_SQL),
    (profiles.table_shape, profiles.TABLE_SHAPE_SQL),
    (profiles.community_area_distinct_count, profiles.COMMUNITY_AREA_DISTINCT_COUNT_SQL),
    (profiles.null_counts_long, profiles.NULL_COUNTS_LONG_SQL),
    (profiles.null_counts_wide, profiles.NULL_COUNTS_WIDE_SQL),
    (records.unmatched_arrests_by_year, records.UNMATCHED_ARRESTS_BY_YEAR_SQL),
    (trends.district_year_over_year, trends.DISTRICT_YEAR_OVER_YEAR_SQL),
    (profiles.column_kinds, profiles.COLUMN_KINDS_SQL),
    (ind.hardship_band_crime_counts, ind.HARDSHIP_BAND_CRIME_COUNTS_SQL),
    (ir.arrest_rate_by_type, ir.ARREST_RATE_BY_TYPE_SQL),
    (lake.monthly_trend_report, lake.MONTHLY_TREND_REPORT_SQL),
]
UNORDERED = [
    (profiles.quality_filter_rejections, profiles.QUALITY_FILTER_REJECTIONS_SQL),
    (profiles.calendar_columns, profiles.CALENDAR_COLUMNS_SQL),
    (profiles.arrest_date_parse, profiles.ARREST_DATE_PARSE_SQL),
    (records.date_range_filter, records.DATE_RANGE_FILTER_SQL),
    (records.crime_arrest_pairs, prepared.CASES_SQL),
    (ingest.crime_window_ingest, ingest.CRIME_WINDOW_INGEST_SQL),
    (ingest.indicator_snapshot_refresh, ingest.INDICATOR_SNAPSHOT_REFRESH_SQL),
    (lake.csv_round_trip, lake.CSV_ROUND_TRIP_SQL),
    (incremental.crime_incremental_ingest, incremental.CRIME_INCREMENTAL_INGEST_SQL),
    (incremental.arrest_incremental_ingest, incremental.ARREST_INCREMENTAL_INGEST_SQL),
]


@pytest.mark.parametrize("fn,sql", ORDERED, ids=[f.__name__ for f, _ in ORDERED])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ordered_report_matches_sql(spark, request, folder, fn, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(spark_frame(fn(spark, base)), duckdb_frame(base, sql), ordered=True)


@pytest.mark.parametrize("fn,sql", UNORDERED, ids=[f.__name__ for f, _ in UNORDERED])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_unordered_report_matches_sql(spark, request, folder, fn, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(spark_frame(fn(spark, base)), duckdb_frame(base, sql))
