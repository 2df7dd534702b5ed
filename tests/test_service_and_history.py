"""Service loads, cases from landed batches, record history, label standards and lasting hotspots.

All rows are made up for the tests; results are worked out by hand.
"""

import datetime as dt
import json

from blotter.plans import lake, records, spatial_reports
from blotter.sources.paged_service import FilteringPagedServiceReader
from blotter.schemas import CRIME_REPORTS
from pyspark.sql.datasource import EqualTo
from tests.lake import T, arrest, crime, indicator, make_lake

RECORD = {"id": "1", "case_number": "A", "date": "2024-05-01T10:00:00.000", "primary_type": "THEFT", "arrest": True,
          "district": "011", "community_area": "1", "latitude": "41.8", "longitude": "-87.7"}


def test_service_load_stores_whole_scans_only(spark, tmp_path):
    body = json.dumps([RECORD, RECORD | {"id": "2", "arrest": "true"}, RECORD | {"id": "3", "date": "2023-01-01T00:00:00.000"}])
    day = T(2024, 6, 1)
    pages = [(1, 7, 0, day, 200, "gateway error"), (2, 7, 0, day, 200, body), (3, 7, 0, day, 200, body), (4, 7, 1000, day, 200, "[]"),
             (5, 8, 0, day, 200, body), (6, 8, 1000, day, 408, None), (7, 8, 2000, day, 200, "[]"), (8, 9, 0, day, 200, body)]
    base, lake_dir = make_lake(spark, crime_pages=pages), str(tmp_path)
    for _ in range(2):
        rows = lake.crime_service_load(spark, base, lake_dir=lake_dir).collect()
        assert [(r["fetch_id"], r["position"], r["id"], r["district"], r["batch_label"]) for r in rows] == [
            (7, 0, 1, 11, "Crimes_2024-05-01_to_2024-05-01_1_rows.csv")]
    assert {r["fetch_id"] for r in spark.read.parquet(f"{lake_dir}/incomplete_scans").collect()} == {8, 9}


def test_cases_from_batches_count_a_record_once(spark, tmp_path):
    windows = [(1, "crimes", T(2024, 1, 1), T(2024, 12, 31), 1), (2, "crimes", T(2024, 5, 1), T(2024, 5, 31), None),
               (3, "arrests", T(2024, 1, 1), T(2024, 12, 31), None)]
    base = make_lake(spark, crime_reports=[crime(1), crime(2), crime(3, date=T(2020, 1, 1))], ingest_windows=windows,
                     arrest_records=[arrest(10), arrest(11), arrest(12, arrest_date="2019-01-01 00:00:00")],
                     area_indicators=[indicator("1.0")])
    for _ in range(2):
        rows = lake.landed_batches_to_cases(spark, base, lake_dir=str(tmp_path)).collect()
        assert sorted((r["id"], r["cb_no"], r["hardship_index"]) for r in rows) == [(1, 10, 50), (1, 11, 50), (2, 10, 50), (2, 11, 50)]
    assert rows[0].asDict().keys() == lake.case_enrichment_build(spark, base).first().asDict().keys()


def test_history_names_what_changed(spark):
    old, new = crime(1, updated_on=T(2024, 6, 1)), crime(1, arrest=False, description=None, updated_on=T(2024, 7, 1))
    rows = records.crime_record_history(spark, make_lake(spark, crime_reports=[new, old, old])).orderBy("version").collect()
    assert [(r["version"], r["valid_to"], r["changed_columns"]) for r in rows] == [
        (1, T(2024, 7, 1), []), (2, None, ["description", "arrest"])]


def test_history_of_odd_rows_sends_every_value_once(spark):
    nan, later = float("nan"), [T(2024, 7, day) for day in (1, 2, 3)]
    rows = [crime(1, None, latitude=nan), crime(1, None, latitude=nan, updated_on=later[0]), crime(1, "", latitude=None, updated_on=later[1]),
            crime(1, "", latitude=None, location="street", updated_on=later[2]), crime(2, date=None)]
    found = records.crime_record_history(spark, make_lake(spark, crime_reports=rows * 3))
    assert sorted((r["id"], r["version"], r["valid_to"] or T(9999, 1, 1), r["changed_columns"]) for r in found.collect()) == [
        (1, 1, later[0], []), (1, 2, later[1], []), (1, 3, later[2], ["case_number", "latitude"]), (1, 4, T(9999, 1, 1), ["location_description"]), (2, 1, T(9999, 1, 1), [])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "struct(" not in plan  # copies are dropped before the shuffle


def test_labels_that_mean_the_same_share_a_standard(spark):
    places = ["STREET"] * 3 + ["Street", "STREET ", "CAR PARK/GARAGE", "CAR PARK / GARAGE", None]
    base = make_lake(spark, crime_reports=[crime(i, location=p) for i, p in enumerate(places)])
    rows = records.category_label_standards(spark, base).filter("field = 'location_description'").collect()
    assert {r["label"]: (r["standard_label"], r["n_rows"]) for r in rows} == {
        "STREET": ("STREET", 3), "Street": ("STREET", 1), "STREET ": ("STREET", 1),
        "CAR PARK/GARAGE": ("CAR PARK / GARAGE", 1), "CAR PARK / GARAGE": ("CAR PARK / GARAGE", 1)}


def test_hotspots_last_three_months_in_a_row(spark):
    months = [T(2023, 11, 5), T(2023, 12, 5), T(2024, 1, 5), T(2024, 3, 5)]
    hot = [crime(10 * i + k, date=m) for i, m in enumerate(months) for k in range(2)]
    other = [crime(1000 + i, date=m, latitude=41.5) for i, m in enumerate(months)]
    rows = spatial_reports.repeat_location_hotspots(spark, make_lake(spark, crime_reports=hot + other)).collect()
    assert [tuple(r)[2:] for r in rows] == [(4, 3, dt.date(2024, 1, 1))]


def test_service_gets_headers_and_only_comparable_filters():
    reader = FilteringPagedServiceReader(CRIME_REPORTS, {"url": "u", "order": "id", "headers": '{"X-Key": "made-up"}'}, None)
    kept = list(reader.pushFilters([EqualTo(("district",), 11), EqualTo(("case_number",), "A")]))
    assert [f.attribute for f in kept] == [("district",)] and reader.clauses == ["case_number = 'A'"]
    assert reader._request(0, 1)["headers"] == {"X-Key": "made-up"}
