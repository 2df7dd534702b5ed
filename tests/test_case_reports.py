"""Case reports against their DuckDB reference SQL, plus the pair-count invariants."""

import pytest
from pyspark.sql import functions as F

from blotter.plans import case_reports as cr
from blotter.plans import prepared
from tests.conftest import assert_same_rows, duckdb_frame, spark_frame

ORDERED = [
    ("cases_by_district", cr.cases_by_district, cr.CASES_BY_DISTRICT_SQL),
    ("arrests_by_district", cr.arrests_by_district, cr.ARRESTS_BY_DISTRICT_SQL),
    ("top_case_numbers", cr.top_case_numbers, cr.TOP_CASE_NUMBERS_SQL),
    ("felony_by_district", cr.felony_by_district, cr.FELONY_BY_DISTRICT_SQL),
    ("misdemeanor_by_district", cr.misdemeanor_by_district, cr.MISDEMEANOR_BY_DISTRICT_SQL),
    ("top_hardship_districts", cr.top_hardship_districts, cr.TOP_HARDSHIP_DISTRICTS_SQL),
    ("top_crime_types", cr.top_crime_types, cr.TOP_CRIME_TYPES_SQL),
    ("top_crime_locations", cr.top_crime_locations, cr.TOP_CRIME_LOCATIONS_SQL),
    ("cases_by_race", cr.cases_by_race, cr.CASES_BY_RACE_SQL),
    ("cases_by_charge_type", cr.cases_by_charge_type, cr.CASES_BY_CHARGE_TYPE_SQL),
    ("unique_cases_by_year", cr.unique_cases_by_year, cr.UNIQUE_CASES_BY_YEAR_SQL),
    ("arrest_lag_by_district", cr.arrest_lag_by_district, cr.ARREST_LAG_BY_DISTRICT_SQL),
]
UNORDERED = [
    ("avg_hardship_by_district", cr.avg_hardship_by_district, cr.AVG_HARDSHIP_BY_DISTRICT_SQL),
    ("avg_no_diploma_by_district", cr.avg_no_diploma_by_district, cr.AVG_NO_DIPLOMA_BY_DISTRICT_SQL),
    ("avg_income_by_district", cr.avg_income_by_district, cr.AVG_INCOME_BY_DISTRICT_SQL),
    ("avg_poverty_by_district", cr.avg_poverty_by_district, cr.AVG_POVERTY_BY_DISTRICT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", ORDERED, ids=[x[0] for x in ORDERED])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ordered_reports_match_sql(spark, request, folder, name, fn, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(spark_frame(fn(spark, base)), duckdb_frame(base, sql), ordered=True)


@pytest.mark.parametrize("name,fn,sql", UNORDERED, ids=[x[0] for x in UNORDERED])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mean_reports_match_sql(spark, request, folder, name, fn, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(spark_frame(fn(spark, base)), duckdb_frame(base, sql))


def test_prepared_tables_match_sql(spark, odd):
    for fn, sql in [(prepared.current_crimes, prepared.CURRENT_CRIMES_SQL), (prepared.crimes, prepared.CRIMES_SQL),
                    (prepared.arrests, prepared.ARRESTS_SQL), (prepared.indicators, prepared.INDICATORS_SQL),
                    (prepared.enriched, prepared.ENRICHED_SQL)]:
        assert_same_rows(spark_frame(fn(spark, odd)), duckdb_frame(odd, sql))


def test_totals_agree_with_pair_count(spark, sf001):
    n_cases = prepared.cases(spark, sf001).count()
    by_district = cr.cases_by_district(spark, sf001)
    assert by_district.agg(F.sum("total_cases")).first()[0] == n_cases
    assert by_district.filter("felony_cases + misdemeanor_cases > total_cases").count() == 0
    assert cr.cases_by_race(spark, sf001).agg(F.sum("crime_count")).first()[0] == n_cases
    assert prepared.enriched(spark, sf001).count() == n_cases


def test_approx_unique_cases_within_five_percent(spark, sf001):
    exact = {r["year"]: r["unique_cases"] for r in cr.unique_cases_by_year(spark, sf001).collect()}
    approx = {r["year"]: r["unique_cases"] for r in cr.approx_unique_cases_by_year(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.05 * n
