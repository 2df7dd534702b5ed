"""Load window audit, restated counts, district repair, area excess and the weekly run. All rows are made up for the tests."""

import json

import numpy as np
import pytest

from blotter.operators.regression import add_fitted
from blotter.plans import indicator_reports, ingest, lake, prepared, spatial_reports, trends
from blotter.schemas import INDICATOR_MEASURES
from blotter.sources.versioned import latest_version_path
from tests.conftest import assert_same_rows, duckdb_frame, spark_frame
from tests.lake import T, arrest, crime, indicator, make_lake


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audits_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(spark_frame(ingest.load_window_audit(spark, base)), duckdb_frame(base, ingest.LOAD_WINDOW_AUDIT_SQL), ordered=True)
    assert_same_rows(spark_frame(trends.monthly_count_restatements(spark, base)), duckdb_frame(base, trends.MONTHLY_COUNT_RESTATEMENTS_SQL), ordered=True)


def test_windows_that_miss_cut_and_share_records(spark):
    crimes = [crime(1, date=T(2023, 12, 31, 23, 50)), crime(2, date=T(2023, 12, 31, 23, 45)), crime(3, date=T(2024, 1, 1)),
              crime(4, date=T(2024, 1, 1)), crime(5, date=T(2024, 3, 1)), crime(6, date=None), crime(7, arrest=False)]
    windows = [(1, "crimes", T(2023, 1, 1), T(2023, 12, 31, 23, 45), None), (2, "crimes", T(2024, 1, 1), T(2024, 12, 31), 2),
               (3, "crimes", T(2024, 1, 1), T(2024, 1, 1), 9), (4, "crimes", T(2025, 1, 1), T(2024, 1, 1), 1), (5, "other", T(2020, 1, 1), T(2025, 1, 1), None)]
    found = ingest.load_window_audit(spark, make_lake(spark, crime_reports=crimes, ingest_windows=windows)).collect()
    assert [tuple(r) for r in found] == [("arrests", None, 0, 0, 0), ("crimes", 1, 1, 0, 0), ("crimes", 2, 3, 1, 2), ("crimes", 3, 2, 0, 2),
                                         ("crimes", 4, 0, 0, 0), ("crimes", None, 1, 0, 0)]


def test_counts_as_reports_showed_them(spark):
    late = {"date": T(2024, 1, 10)}
    versions = [crime(1, updated_on=T(2024, 2, 1), **late), crime(2, updated_on=T(2024, 2, 1, 0, 0, 1), **late),
                # Not an arrest at first, moved to another month later.
                crime(3, arrest=False, updated_on=T(2024, 1, 11), **late), crime(3, updated_on=T(2024, 3, 5), **late),
                crime(3, date=T(2023, 12, 31), updated_on=T(2024, 5, 1)), crime(9, arrest=False, updated_on=T(2024, 6, 1))]
    found = trends.monthly_count_restatements(spark, make_lake(spark, crime_reports=versions)).collect()
    assert [(r.months_after, r.incident_count) for r in found if r.month.year == 2024] == [(0, 1), (1, 2), (2, 3), (3, 2), (4, 2)]
    assert {(r.month.year, r.current_count) for r in found} == {(2024, 2), (2023, 1)}
    assert [(str(r.as_of), r.incident_count) for r in found if r.month.year == 2023] == [
        ("2024-01-01", 0), ("2024-02-01", 0), ("2024-03-01", 0), ("2024-04-01", 0), ("2024-05-01", 1), ("2024-06-01", 1)]
    assert trends.monthly_count_restatements(spark, make_lake(spark)).collect() == []


def square(x, y, size=1.0):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def test_districts_proposed_from_locations(spark, tmp_path):
    shapes = [(1, "one", json.dumps([square(0, 0), square(0.4, 0.4, 0.2)])), (2, "two", json.dumps([square(0.8, 0)])), (3, "no shape", None)]
    places = {1: (1, 0.1, 0.1), 2: (1, 0.9, 0.1), 3: (1, 1.5, 0.1), 4: (1, 0.5, 0.5), 5: (None, 0.1, 0.1), 6: (None, 0.9, 0.1), 7: (None, 5.0, 5.0),
              8: (3, 0.1, 0.1), 9: (4, 0.1, 0.1), 10: (None, None, 0.1), 11: (None, float("nan"), 0.1), 12: (2, 5.0, 5.0)}
    crimes = [crime(k, district=d, longitude=x, latitude=y, arrest=False) for k, (d, x, y) in places.items()]
    base = make_lake(spark, crime_reports=crimes, police_districts=shapes)
    found = {r.id: (r.district, r.proposed_district) for r in spatial_reports.district_repair(spark, base, str(tmp_path)).collect()}
    assert found == {3: (1, 2), 4: (1, None), 5: (None, 1), 6: (None, None), 7: (None, None), 12: (2, None)}
    repaired = spark.read.parquet(latest_version_path(spark, str(tmp_path / "repaired_crimes")))
    assert {r.id: r.district for r in repaired.collect()} == {k: d for k, (d, *_) in places.items()} | {5: 1}


def inside(shape, x, y):
    """Every point against every edge: inside the outer ring and in no hole."""
    held = []
    for ring in shape:
        (x0, y0), (x1, y1) = np.array(ring[:-1]).T[:, :, None], np.array(ring[1:]).T[:, :, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            held.append((((y0 > y) != (y1 > y)) & (x < (x1 - x0) * (y - y0) / (y1 - y0) + x0)).sum(axis=0) % 2 == 1)
    return held[0] & ~np.any([*held[1:], np.zeros(len(x), bool)], axis=0)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_district_repair_equals_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    crimes = duckdb_frame(base, prepared.CURRENT_CRIMES_SQL)
    crimes = crimes[np.isfinite(crimes.latitude) & np.isfinite(crimes.longitude)].astype({"district": "Float64"})
    shapes = {r.district: json.loads(r.coordinates_json) for r in duckdb_frame(base, "SELECT * FROM police_districts").itertuples()}
    held = np.array([inside(shape, crimes.longitude.to_numpy(), crimes.latitude.to_numpy()) for shape in shapes.values()])
    expected = {}
    for key, district, own in zip(crimes.id, crimes.district.to_numpy(float, na_value=np.nan), held.T):
        around = [d for d, is_in in zip(shapes, own) if is_in]
        recorded = None if np.isnan(district) else int(district)
        if recorded is None or recorded in shapes and recorded not in around:
            expected[key] = recorded, around[0] if len(around) == 1 else None
    found = {r.id: (r.district, r.proposed_district) for r in spatial_reports.district_repair(spark, base).collect()}
    assert expected and found == expected


def test_excess_equals_a_plain_least_squares_fit(spark, sf001):
    areas = spark_frame(indicator_reports.area_crime_vs_indicators(spark, sf001)).set_index("community_area")
    whole = areas.dropna(subset=INDICATOR_MEASURES)
    x = np.column_stack([np.ones(len(whole)), whole[INDICATOR_MEASURES].astype(float)])
    fitted = x @ np.linalg.lstsq(x, whole.incident_count.astype(float), rcond=None)[0]
    found = spark_frame(indicator_reports.crime_beyond_indicators(spark, sf001)).set_index("community_area")
    assert len(found) == len(areas) and found.expected_count.notna().sum() == len(whole)
    np.testing.assert_allclose(found.loc[whole.index, "expected_count"], fitted, atol=1e-6)
    assert abs(found.excess.sum()) < 1e-6 and found.excess.dropna().is_monotonic_decreasing


def test_fit_with_dependent_constant_and_missing_features(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=30), rng.normal(size=30) * 1e6 + 5e8
    y = 3 * a + b / 1e6 + rng.normal(size=30)
    rows = [(float(v), float(p), float(q), float(p * 1000 + 7), 0.1) for v, p, q in zip(y, a, b)]
    df = spark.createDataFrame([*rows, (1.0, None, 1.0, 1.0, 0.1), (1.0, float("nan"), 1.0, 1.0, 0.1)], "y double, a double, b double, again double, same double")
    got = [r.fitted for r in add_fitted(df, "y", ["a", "b", "again", "same"]).collect()]
    x = np.column_stack([np.ones(30), a, (b - b.mean()) / b.std()])
    np.testing.assert_allclose(got[:30], x @ np.linalg.lstsq(x, y, rcond=None)[0], atol=1e-6)
    assert got[30:] == [None, None]
    few = spark.createDataFrame(rows[:5], df.schema)
    assert {r.fitted for r in add_fitted(few, "y", ["a", "b", "again", "same"]).collect()} == {None}
    assert [r.fitted for r in add_fitted(few, "y", ["same"]).collect()] == pytest.approx([y[:5].mean()] * 5)


def test_weekly_run_shows_what_changed(spark, tmp_path):
    fetched = [{"id": "1", "case_number": "C1", "date": "2024-05-01T12:00:00.000", "primary_type": "THEFT", "description": "D", "location_description": "STREET",
                "arrest": True, "district": "002", "community_area": "1", "latitude": "41.8", "longitude": "-87.7", "updated_on": "2024-07-01T00:00:00.000"}]
    fetched.append(fetched[0] | {"id": "5", "case_number": "C5", "district": "003"})
    base = make_lake(spark, crime_reports=[crime(1), crime(2, "C2"), crime(3, "C3", district=2, arrest=False)], crime_pages=[(1, 1, 0, T(2024, 7, 2), 200, json.dumps(fetched))],
                     arrest_records=[arrest(1), arrest(2, charge_type="F"), arrest(2, charge_type="F"), arrest(3, "C2")], area_indicators=[indicator("1", "40")])
    first = lake.weekly_results_refresh(spark, base, str(tmp_path)).collect()
    assert [tuple(r) for r in first] == [(1, 2, 1, 3, 1, 0, 1, 40.0), (2, 0, 1, 0, 2, 1, 1, 40.0), (3, 0, 1, 0, 0, 0, 0, None)]
    second = lake.weekly_results_refresh(spark, base, str(tmp_path)).collect()
    assert [tuple(r) for r in second] == [(d, n, n, c, c, *rest) for d, _, n, _, c, *rest in map(tuple, first)]
    results = latest_version_path(spark, str(tmp_path / "enriched")), str(tmp_path / "results" / "version=000002" / "cases_by_district")
    assert spark.read.parquet(results[0]).count() == 3 and spark.read.csv(results[1], header=True).count() == 2


def test_weekly_run_sorts_out_versions_once_and_leaves_out_odd_rows(spark):
    # Made-up rows: an older version, a copy, and crimes and bookings that lack a field.
    base = make_lake(spark, crime_reports=[crime(1, district=3, updated_on=T(2024, 5, 2)), crime(1), crime(1), crime(2, None), crime(3, district=None), crime(4, "C4", location=None)],
                     arrest_records=[arrest(1), arrest(1), arrest(2, race=None), arrest(3, None), arrest(4, "C4", charge_type="X")])
    found = lake.weekly_results_refresh(spark, base)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 2, 2, 2, 0, 1, None)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Window [row_number()") == 1


def test_results_of_few_groups_are_read_without_the_case_numbers(spark):
    base = make_lake(spark, crime_reports=[crime(i, f"C{i}", location=None) for i in range(9)], arrest_records=[arrest(i, f"C{i}") for i in range(9)])
    results = lake.district_results(prepared.enriched(spark, base))
    for name, df in results.items():
        cases = spark.read.parquet(*df.inputFiles()).filter("case_number IS NOT NULL").count()
        assert cases == (9 if name == "top_case_numbers" else 0), name
    assert [tuple(r) for r in results["top_crime_locations"].collect()] == [(None, 9)]


def test_weekly_run_over_whole_tables(spark, sf001):
    found = spark_frame(lake.weekly_results_refresh(spark, sf001)).set_index("district")
    before = duckdb_frame(sf001, prepared.PREPARED_SQL + "SELECT district, count(*) AS n FROM crimes GROUP BY 1").set_index("district").n
    pairs = duckdb_frame(sf001, prepared.PREPARED_SQL + "SELECT district, count(*) AS n FROM cases GROUP BY 1").set_index("district").n
    assert (found.incidents_before == before.reindex(found.index).fillna(0)).all() and (found.cases_before == pairs.reindex(found.index).fillna(0)).all()
