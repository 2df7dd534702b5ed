"""Hand-written inputs, one per semantic trap of the jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions.parsing import parse_wall_clock, parse_whole_number
from blotter.operators.batches import union_by_name_strict
from blotter.operators.profiling import column_kinds, distinct_count_with_null
from blotter.operators.ranking import top_k
from blotter.operators.scaling import minmax_scale, share_pct
from blotter.operators.timeseries import centered_mean, monthly_counts
from blotter.plans import case_reports, incident_reports, ingest, prepared, profiles
from blotter.schemas import CRIME_REPORTS
from tests.lake import T, arrest, crime, indicator, make_lake


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_arrest_flag_filter_and_split(spark):
    base = make_lake(spark, crime_reports=[crime(1, arrest=True), crime(2, arrest=False), crime(3, arrest=None)],
                     arrest_records=[arrest(10)])
    assert prepared.crimes(spark, base).count() == 1
    strict = collect(case_reports.arrests_by_district(spark, base))
    assert strict == [(1, 1, 1, 0)]
    loose = collect(case_reports.arrests_by_district(spark, base, arrests_only=False))
    assert loose == [(1, 3, 1, 1)]


def test_pairs_multiply_and_null_keys_never_match(spark):
    crimes = [crime(1, "K"), crime(2, "K"), crime(3, None)]
    arrests = [arrest(10, "K"), arrest(11, "K"), arrest(12, "K"), arrest(13, None), arrest(14, "K ")]
    base = make_lake(spark, crime_reports=crimes, arrest_records=arrests)
    assert prepared.cases(spark, base).count() == 6
    assert collect(case_reports.top_case_numbers(spark, base)) == [("K", 6)]


def test_charge_codes_count_exactly(spark):
    arrests = [arrest(10, charge_type="F"), arrest(11, charge_type="M"), arrest(12, charge_type="X"),
               arrest(13, charge_type="f")]
    base = make_lake(spark, crime_reports=[crime(1)], arrest_records=arrests)
    assert collect(case_reports.cases_by_district(spark, base)) == [(1, 1, 1, 4)]
    assert collect(case_reports.felony_by_district(spark, base)) == [(1, 1)]


def test_hardship_mean_weighs_cases_and_skips_unmatched(spark):
    crimes = [crime(1, "A", community_area=1), crime(2, "B", community_area=1), crime(3, "C", community_area=1),
              crime(4, "D", community_area=2), crime(5, "E", community_area=3)]
    arrests = [arrest(10 + i, c) for i, c in enumerate("ABCDE")]
    inds = [indicator("1", "90"), indicator("2", "10"), indicator(" ", None, name="CITYWIDE")]
    base = make_lake(spark, crime_reports=crimes, arrest_records=arrests, area_indicators=inds)
    assert collect(case_reports.avg_hardship_by_district(spark, base)) == [(1, 70.0)]


def test_area_keys_parse_through_a_number(spark):
    df = spark.createDataFrame([("25",), ("25.0",), ("025",), ("",), ("x",), (None,), (" 7 ",), ("25.5",)], "t string")
    assert [r[0] for r in df.select(parse_whole_number("t")).collect()] == [25, 25, 25, None, None, None, 7, None]


def test_top_k_tie_goes_to_smaller_key_however_partitioned(spark):
    rows = [("b", 5), ("a", 5), ("c", 5), ("d", 9)]
    for parts in (1, 3):
        df = spark.createDataFrame(rows, "k string, n long").repartition(parts)
        assert collect(top_k(df, "n", 2, "k")) == [("d", 9), ("a", 5)]


def test_weekday_series_groups_by_day_of_week(spark):
    base = make_lake(spark, crime_reports=[crime(1, date=T(2024, 11, 17, 9)), crime(2, date=T(2024, 11, 24, 9))])
    assert collect(incident_reports.incidents_by_year_month_weekday(spark, base)) == [(2024, 11, 1, 2)]


def test_boundary_rows_land_in_each_window_once(spark):
    windows = [(1, "crimes", T(2023, 1, 1), T(2023, 12, 31, 23, 45), None),
               (2, "crimes", T(2023, 12, 31, 23, 45), T(2024, 12, 31, 23, 45), None),
               (3, "crimes", T(2024, 3, 1), T(2024, 3, 1), None)]
    crimes = [crime(1, date=T(2023, 12, 31, 23, 50)), crime(2, date=T(2024, 1, 1, 0, 0)),
              crime(3, date=T(2023, 12, 31, 23, 45)), crime(4, date=T(2024, 3, 1))]
    base = make_lake(spark, crime_reports=crimes, ingest_windows=windows)
    got = sorted((r["window_id"], r["id"]) for r in ingest.crime_yearly_backfill(spark, base).collect())
    assert got == [(1, 3), (2, 1), (2, 2), (2, 3), (2, 4), (3, 4)]


def test_union_aligns_by_name_and_rejects_bad_batches(spark):
    a = spark.createDataFrame([], CRIME_REPORTS)
    cols = list(reversed(CRIME_REPORTS.fieldNames()))
    b = spark.createDataFrame([crime(1)], CRIME_REPORTS).select(*cols, F.lit(1).alias("extra"))
    out = union_by_name_strict([("a", a), ("b", b)], CRIME_REPORTS)
    assert out.columns == ["source", *CRIME_REPORTS.fieldNames()] and out.count() == 1
    with pytest.raises(ValueError):
        union_by_name_strict([], CRIME_REPORTS)
    with pytest.raises(ValueError):
        union_by_name_strict([("b", b.drop("district"))], CRIME_REPORTS)
    with pytest.raises(ValueError):
        union_by_name_strict([("b", b.withColumn("district", F.col("district").cast("string")))], CRIME_REPORTS)


def test_snapshot_label_keeps_colon_out_of_paths(spark, tmp_path):
    base = make_lake(spark, area_indicators=[indicator("1"), indicator("", None, name="CITYWIDE")])
    lake = str(tmp_path / "lake")
    out = ingest.indicator_snapshot_refresh(spark, base, loaded_at=dt.datetime(2024, 11, 27, 15, 22), lake_dir=lake)
    assert out.count() == 2
    label = spark.read.parquet(f"{lake}/manifest/indicators").first()["label"]
    assert label == "socio_econ_indicators-2024-11-27-15:22_2_rows.csv"
    import os
    assert all(":" not in p for root, dirs, files in os.walk(lake) for p in dirs + files)


def test_location_spellings_stay_apart(spark):
    crimes = [crime(1, location="CAR PARK / GARAGE"), crime(2, location="CAR PARK/GARAGE"), crime(3, location=None)]
    base = make_lake(spark, crime_reports=crimes, arrest_records=[arrest(10)])
    got = collect(case_reports.top_crime_locations(spark, base))
    assert got == [("CAR PARK / GARAGE", 1), ("CAR PARK/GARAGE", 1), (None, 1)]


def test_column_kinds_classify_by_value(spark):
    df = spark.createDataFrame([("1", "a", None, "2.5e3"), ("2.5", "3", None, " ")], "n string, m string, z string, b string")
    got = {r["column"]: r["kind"] for r in column_kinds(df).collect()}
    assert got == {"n": "numeric", "m": "categorical", "z": "categorical", "b": "categorical"}


def test_clock_change_time_stays_put(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10T02:30:00.000",), ("2024-03-10 02:30:00",), ("N/A",), ("",)], "t string")
        got = [r[0] for r in df.select(parse_wall_clock("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [T(2024, 3, 10, 2, 30), T(2024, 3, 10, 2, 30), None, None]


def test_constant_input_scales_and_correlates_to_null(spark):
    df = spark.createDataFrame([(1, 5), (2, 5)], "k int, n long")
    assert [r["scaled"] for r in minmax_scale(df, "n").collect()] == [None, None]


def test_gap_filled_months_and_centred_mean(spark):
    rows = [(T(2024, 1, 5),)] * 3 + [(T(2024, 2, 5),)] * 6 + [(T(2024, 4, 5),)] * 9 + [(T(2024, 5, 5),)] * 3
    df = spark.createDataFrame(rows, "date timestamp_ntz")
    out = centered_mean(monthly_counts(df, "date"), "incident_count", "date").orderBy("date")
    got = [(r["date"], r["incident_count"], r["smoothed"]) for r in out.collect()]
    assert got == [(dt.date(2024, 1, 31), 3, None), (dt.date(2024, 2, 29), 6, 3.0), (dt.date(2024, 3, 31), 0, 5.0),
                   (dt.date(2024, 4, 30), 9, 4.0), (dt.date(2024, 5, 31), 3, None)]


def test_top_share_example(spark):
    df = spark.createDataFrame([("a", 6), ("b", 2), ("c", 1)], "k string, count long")
    assert [r["pct"] for r in share_pct(top_k(df, "count", 2, "k"), "count").collect()] == [75.0, 25.0]


def test_distinct_count_counts_null_once(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "c int")
    assert distinct_count_with_null(df, "c").first()[0] == 2


def test_latest_version_wins_and_copies_collapse(spark):
    rows = [crime(1, arrest=True, updated_on=T(2024, 1, 1)), crime(1, arrest=False, updated_on=T(2024, 2, 1)),
            crime(1, arrest=False, updated_on=T(2024, 2, 1)), crime(2, updated_on=T(2024, 1, 1))]
    base = make_lake(spark, crime_reports=rows)
    current = {r["id"]: r["arrest"] for r in prepared.current_crimes(spark, base).collect()}
    assert current == {1: False, 2: True}
    shapes = {r["table_name"]: r["n_rows"] for r in profiles.table_shape(spark, base).collect()}
    assert shapes["crime_reports"] == 4 and shapes["current_crimes"] == 2 and shapes["crimes"] == 1


def test_cap_per_group_is_exact_and_stable(spark):
    from blotter.operators.batches import cap_per_group
    rows = [(g, i, cap) for g, n, cap in [(1, 500, 120), (2, 50, 100), (3, 300, None), (4, 10, 0)] for i in range(n)]
    df = spark.createDataFrame(rows, "g int, id long, cap long")
    runs = []
    for parts in (1, 7):
        out = cap_per_group(df.repartition(parts), "g", "cap", ["id"], buckets=16)
        got = out.collect()
        counts = {}
        for r in got:
            counts[r["g"]] = counts.get(r["g"], 0) + 1
        assert counts == {1: 120, 2: 50, 3: 300}
        assert len({(r["g"], r["id"]) for r in got}) == len(got)
        runs.append(sorted((r["g"], r["id"]) for r in got))
    assert runs[0] == runs[1]


def test_correlation_of_constant_counts_is_null(spark):
    from blotter.plans import indicator_reports
    crimes = [crime(i, f"K{i}", community_area=1 + i % 3) for i in range(6)]
    inds = [indicator("1", "10", diploma=1.0), indicator("2", "20", diploma=2.0), indicator("3", "30", diploma=None),
            indicator("", None, name="CITYWIDE")]
    base = make_lake(spark, crime_reports=crimes, area_indicators=inds)
    got = {r["indicator"]: (r["n_pairs"], r["pearson_r"]) for r in indicator_reports.indicator_correlation(spark, base).collect()}
    assert got["hardship_index"] == (3, None)
    assert got["percent_aged_25_without_high_school_diploma"] == (2, None)
