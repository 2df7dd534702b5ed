"""Arrest loads, CSV read as text and row limits, by hand. All rows are made up for the tests."""

from blotter.operators.ranking import limit_rows
from blotter.plans import ingest
from blotter.sources.csv_files import read_csv_strings
from tests.lake import T, arrest, make_lake


def test_arrest_window_keeps_complete_arrests_of_both_ends(spark, tmp_path):
    rows = [arrest(1, arrest_date="2024-03-01T00:00:00.000"), arrest(2, arrest_date="2024-03-31 23:59:59"), arrest(2, arrest_date="2024-03-31 23:59:59"),
            arrest(3, arrest_date="2024-04-01 00:00:00"), arrest(4, arrest_date="N/A"), arrest(5, arrest_date="2024-03-05 00:00:00", race=None)]
    window = {"start": T(2024, 3, 1), "end": T(2024, 3, 31, 23, 59, 59), "lake_dir": str(tmp_path)}
    base = make_lake(spark, arrest_records=rows)
    landed = ingest.arrest_window_ingest(spark, base, **window)
    assert sorted(r["arrest_date"] for r in landed.collect()) == [T(2024, 3, 1), T(2024, 3, 31, 23, 59, 59)]
    assert ingest.arrest_window_ingest(spark, base, max_records=1, **window).count() == 1
    assert ingest.landed_batches(spark, str(tmp_path), "arrests").count() == 1  # the reload took the batch's place


def test_arrest_backfill_lands_a_capped_batch_per_window(spark, tmp_path):
    rows = [arrest(k, arrest_date=f"202{k % 3}-06-01 00:00:00") for k in range(30)]
    windows = [(1, "arrests", T(2020, 1, 1), T(2020, 12, 31, 23, 45), 4), (2, "arrests", T(2021, 1, 1), T(2022, 12, 31, 23, 45), None),
               (3, "arrests", T(2019, 1, 1), T(2019, 12, 31), None), (4, "crimes", T(2020, 1, 1), T(2022, 12, 31), None)]
    landed = ingest.arrest_yearly_backfill(spark, make_lake(spark, arrest_records=rows, ingest_windows=windows), lake_dir=str(tmp_path))
    assert {r["window_id"]: r["count"] for r in landed.groupBy("window_id").count().collect()} == {1: 4, 2: 20}


def test_csv_as_text_keeps_every_value_as_written(spark, tmp_path):
    (tmp_path / "arrests.csv").write_text('case_number,n\n"a ""quoted"", case",007\n,1e3\n"two\nlines",\n')
    found = read_csv_strings(spark, str(tmp_path / "arrests.csv"))
    assert dict(found.dtypes) == {"case_number": "string", "n": "string"}
    assert {tuple(r) for r in found.collect()} == {('a "quoted", case', "007"), (None, "1e3"), ("two\nlines", None)}


def test_limited_rows(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (None, "x"), (2, "b")], "k int, v string")
    assert [r.v for r in limit_rows(df, 2, "k").collect()] == ["a", "b"]
    assert limit_rows(df, 3).count() == 3 and limit_rows(df, 9).count() == 4
