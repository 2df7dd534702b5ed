"""Load and lake jobs on the stored tables: brute-force versions, round trips and laws."""

import json
import os

import pandas as pd
import pytest

from blotter.plans import case_reports, ingest, lake, prepared
from blotter.schemas import CRIME_ANALYSED, CRIME_COLUMNS, CRIME_REPORTS
from blotter.sources.csv_files import read_csv, write_csv
from tests.conftest import assert_same_rows, duckdb_frame, spark_frame
from tests.lake import T, crime, make_lake


def _typed(obj):
    """Convert one service record the way a reader of the service documentation would."""
    def num(v, kind):
        try:
            return kind(v.strip()) if isinstance(v, str) else None
        except ValueError:
            return None

    def ts(v):
        if not isinstance(v, str):
            return None
        try:
            return pd.Timestamp(v.strip().replace("T", " ")).to_pydatetime()
        except ValueError:
            return None
    return (num(obj.get("id"), int), obj.get("case_number"), ts(obj.get("date")), obj.get("primary_type"),
            obj.get("description"), obj.get("location_description"),
            obj.get("arrest") if isinstance(obj.get("arrest"), bool) else None,
            num(obj.get("district"), int), num(obj.get("community_area"), int), num(obj.get("latitude"), float),
            num(obj.get("longitude"), float), ts(obj.get("updated_on")))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_json_records_match_python_parse(spark, request, folder):
    base = request.getfixturevalue(folder)
    pages = pd.read_parquet(os.path.join(base, "crime_pages.parquet"))
    expected = []
    for page in pages[pages.status == 200].itertuples():
        for pos, obj in enumerate(json.loads(page.body)):
            expected.append((page.page_id, pos, *_typed(obj)))
    exp = pd.DataFrame(expected, columns=["page_id", "position", *CRIME_COLUMNS])
    assert_same_rows(spark_frame(lake.json_records_scan(spark, base)), exp)


def _fetch_brute_force(pages: pd.DataFrame, max_records=None):
    out = []
    for fetch_id, g in pages.groupby("fetch_id"):
        ok = g[g.status == 200].sort_values("page_id").drop_duplicates("page_offset")
        bodies = {r.page_offset: json.loads(r.body) for r in ok.itertuples()}
        end = min(o for o, b in bodies.items() if b == [])
        assert all(o in bodies for o in range(0, end, 1000))
        n = 0
        for offset in range(0, end, 1000):
            for pos, obj in enumerate(bodies[offset]):
                if max_records is None or n < max_records:
                    out.append((fetch_id, offset, pos, *_typed(obj)))
                n += 1
    return pd.DataFrame(out, columns=["fetch_id", "page_offset", "position", *CRIME_COLUMNS])


@pytest.mark.parametrize("cap", [None, 1500])
def test_page_fetch_matches_brute_force(spark, sf001, cap):
    pages = pd.read_parquet(os.path.join(sf001, "crime_pages.parquet"))
    got = spark_frame(lake.crime_page_fetch(spark, sf001, max_records=cap))
    assert_same_rows(got, _fetch_brute_force(pages, cap))


def test_page_fetch_fails_on_a_gap(spark):
    # Made-up service pages for the test: offset 1000 only ever timed out.
    body = json.dumps([{"id": "1", "case_number": "X1"}])
    pages = [(1, 5, 0, T(2024, 1, 1), 200, body), (2, 5, 1000, T(2024, 1, 1), 408, None),
             (3, 5, 2000, T(2024, 1, 1), 200, "[]")]
    base = make_lake(spark, crime_pages=pages)
    with pytest.raises(Exception, match="missing page"):
        lake.crime_page_fetch(spark, base).collect()


def test_upsert_keeps_newest_and_is_idempotent(spark, sf001, tmp_path):
    stored = spark_frame(prepared.current_crimes(spark, sf001))
    updates = spark_frame(lake.json_records_scan(spark, sf001)).drop(columns=["page_id", "position"])
    updates = updates[updates.id.notna()]
    both = pd.concat([stored.assign(_side=0), updates.assign(_side=1)])
    both = both.sort_values(["id", "updated_on", "_side"], ascending=[True, False, True])
    expected = both.drop_duplicates("id").drop(columns="_side")
    lake_dir = str(tmp_path)
    merged = lake.crime_record_upsert(spark, sf001, lake_dir=lake_dir)
    assert_same_rows(spark_frame(merged), expected)
    again = lake.crime_record_upsert(spark, sf001, lake_dir=lake_dir)
    assert_same_rows(spark_frame(again), expected)
    from blotter.sources.versioned import latest_version_path
    assert latest_version_path(spark, f"{lake_dir}/current_crimes").endswith("version=000001")


def test_batch_union_keeps_every_row(spark, sf001):
    out = lake.batch_union(spark, sf001)
    counts = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert counts["stored"] == spark.read.parquet(os.path.join(sf001, "crime_reports.parquet")).count()
    assert counts["page"] == lake.json_records_scan(spark, sf001).count()


def test_csv_round_trip_is_exact(spark, sf001, tmp_path):
    assert_same_rows(spark_frame(lake.csv_round_trip(spark, sf001, lake_dir=str(tmp_path))),
                     spark_frame(prepared.current_crimes(spark, sf001)))


def test_csv_round_trip_of_awkward_values(spark, tmp_path):
    # Made-up values for the test: separators, quotes, line breaks, spaces, non-ASCII.
    rows = [crime(1, case='A,"B"', description="line1\nline2", location="STREET ", primary_type=""),
            crime(2, case=None, description="Ölçü ñ 漢字 " + "x" * 5000, location=None,
                  date=T(2024, 3, 10, 2, 30, 0, 123456))]
    df = spark.createDataFrame(rows, CRIME_REPORTS)
    path = str(tmp_path / "csv")
    write_csv(df, path)
    assert_same_rows(spark_frame(read_csv(spark, path, CRIME_REPORTS)), spark_frame(df))


def test_csv_header_in_another_order_fails(spark, tmp_path):
    df = spark.createDataFrame([crime(1)], CRIME_REPORTS)
    path = str(tmp_path / "swapped")
    write_csv(df.select(*reversed(df.columns)), path)
    with pytest.raises(Exception):
        read_csv(spark, path, CRIME_REPORTS).collect()


def test_enrichment_build_matches_sql(spark, sf001, tmp_path):
    got = lake.case_enrichment_build(spark, sf001, lake_dir=str(tmp_path))
    assert_same_rows(spark_frame(got), duckdb_frame(sf001, prepared.ENRICHED_SQL))
    from blotter.sources.versioned import latest_version_path
    assert spark.read.parquet(latest_version_path(spark, str(tmp_path / "cases"))).count() == got.count()


def test_published_results_equal_pair_count_reports(spark, sf001, tmp_path):
    stored = lake.case_enrichment_build(spark, sf001, lake_dir=str(tmp_path))
    results = lake.district_results(stored)
    ordered = {"cases_by_district", "arrests_by_district", "top_case_numbers", "felony_by_district",
               "misdemeanor_by_district", "top_hardship_districts", "top_crime_types", "top_crime_locations",
               "cases_by_race"}
    for name, df in results.items():
        expected = getattr(case_reports, name)(spark, sf001)
        assert_same_rows(spark_frame(df), spark_frame(expected), ordered=name in ordered)
    summary = lake.district_results_publish(spark, sf001, lake_dir=str(tmp_path / "pub"))
    assert summary.count() == 12


WINDOW_SQL = prepared.PREPARED_SQL + """
SELECT w.window_id, w.max_records, count(c.id) AS n, min(c.date) AS lo, max(c.date) AS hi
FROM ingest_windows w LEFT JOIN crimes c ON c.date BETWEEN w.start_at AND w.end_at
WHERE w.dataset = 'crimes' GROUP BY 1, 2 ORDER BY 1
"""


def test_backfill_caps_each_window_exactly(spark, sf001, tmp_path):
    landed = ingest.crime_yearly_backfill(spark, sf001, lake_dir=str(tmp_path))
    got = {r["window_id"]: r["count"] for r in landed.groupBy("window_id").count().collect()}
    expected = duckdb_frame(sf001, WINDOW_SQL)
    for r in expected.itertuples():
        want = r.n if pd.isna(r.max_records) else min(r.n, int(r.max_records))
        assert got.get(r.window_id, 0) == want
    assert landed.groupBy("window_id", "id").count().filter("count > 1").count() == 0
    crimes = prepared.crimes(spark, sf001).select("id", *CRIME_ANALYSED)
    assert landed.select("id", *CRIME_ANALYSED).exceptAll(crimes.unionAll(crimes).unionAll(crimes)).count() == 0
    n_landed = landed.count()
    again = ingest.crime_yearly_backfill(spark, sf001, lake_dir=str(tmp_path))
    assert again.count() == n_landed
    assert ingest.landed_batches(spark, str(tmp_path), "crimes").count() == n_landed


def test_manifest_matches_uncapped_windows(spark, sf001, tmp_path):
    manifest = {r["window_id"]: r for r in ingest.crime_batch_manifest(spark, sf001, lake_dir=str(tmp_path)).collect()}
    for r in duckdb_frame(sf001, WINDOW_SQL).itertuples():
        if r.n == 0:
            assert r.window_id not in manifest
        elif pd.isna(r.max_records) or r.max_records >= r.n:
            m = manifest[r.window_id]
            assert (m["n_rows"], m["min_date"], m["max_date"]) == (r.n, r.lo.to_pydatetime(), r.hi.to_pydatetime())
            assert m["label"] == f"crimes_{r.lo:%Y-%m-%d}_to_{r.hi:%Y-%m-%d}_{r.n}_rows.csv"


def test_window_ingest_replaces_its_batch(spark, sf001, tmp_path):
    lake_dir = str(tmp_path)
    first = ingest.crime_window_ingest(spark, sf001, lake_dir=lake_dir).count()
    expected = duckdb_frame(sf001, prepared.PREPARED_SQL + """
        SELECT count(*) AS n FROM crimes
        WHERE date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-11-27 00:00:00'""")
    assert first == expected.n[0]
    assert ingest.crime_window_ingest(spark, sf001, lake_dir=lake_dir).count() == first
    empty = ingest.crime_window_ingest(spark, sf001, start=T(1990, 1, 1), end=T(1990, 1, 2), lake_dir=lake_dir)
    assert empty.count() == 0
    assert ingest.landed_batches(spark, lake_dir, "crimes").count() == first
    capped = ingest.crime_window_ingest(spark, sf001, max_records=100, lake_dir=lake_dir)
    assert capped.count() == 100
    assert ingest.landed_batches(spark, lake_dir, "crimes").count() == 100


def test_recent_refresh_lands_latest_windows(spark, sf001, tmp_path):
    got = {r["dataset"]: r for r in ingest.recent_window_refresh(spark, sf001, lake_dir=str(tmp_path)).collect()}
    sql = prepared.PREPARED_SQL + """
    , recent AS (SELECT * FROM ingest_windows QUALIFY row_number() OVER
                 (PARTITION BY dataset ORDER BY end_at DESC, window_id DESC) = 1)
    SELECT 'crimes' AS dataset, r.window_id, count(c.id) AS n FROM recent r
      LEFT JOIN crimes c ON c.date BETWEEN r.start_at AND r.end_at WHERE r.dataset = 'crimes' GROUP BY 1, 2
    UNION ALL
    SELECT 'arrests', r.window_id, count(a.cb_no) FROM recent r
      LEFT JOIN arrests a ON a.arrest_date BETWEEN r.start_at AND r.end_at WHERE r.dataset = 'arrests' GROUP BY 1, 2
    """
    for r in duckdb_frame(sf001, sql).itertuples():
        if r.n == 0:
            assert r.dataset not in got
        else:
            assert got[r.dataset]["window_id"] == r.window_id and got[r.dataset]["n_rows"] <= r.n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_area_refresh_keeps_coordinates_exactly(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    got = {r["feature_id"]: r for r in ingest.disadvantaged_area_refresh(spark, base, lake_dir=str(tmp_path)).collect()}
    shapes = pd.read_parquet(os.path.join(base, "area_shapes.parquet"))
    assert len(got) == len(shapes)
    for s in shapes.itertuples():
        row = got[s.feature_id]
        assert dict(row["properties"]) == {k: str(v) for k, v in json.loads(s.properties_json).items()}
        assert row["geometry_type"] == s.geometry_type
        if s.coordinates_json is None or s.geometry_type is None:
            assert row["polygons"] is None
            continue
        coords = json.loads(s.coordinates_json)
        expected = [coords] if s.geometry_type == "Polygon" else coords
        assert [[[list(p) for p in ring] for ring in poly] for poly in row["polygons"]] == expected


def test_page_cap_across_blocks_matches_brute_force(spark, sf001):
    from blotter.sources.pages import fetch_records
    from blotter.sources.tables import read_table
    pages = pd.read_parquet(os.path.join(sf001, "crime_pages.parquet"))
    for cap in (1, 999, 1000, 1001, 1500):
        got = fetch_records(read_table(spark, sf001, "crime_pages"), max_records=cap, block_pages=1)
        assert_same_rows(spark_frame(got), _fetch_brute_force(pages, cap))


def test_page_fetch_fails_when_a_scan_never_succeeds(spark):
    # Made-up service pages for the test: fetch 6 only ever timed out; fetch 5 is complete.
    body = json.dumps([{"id": "1", "case_number": "X1"}])
    pages = [(1, 5, 0, T(2024, 1, 1), 200, body), (2, 5, 1000, T(2024, 1, 1), 200, "[]"),
             (3, 6, 0, T(2024, 1, 1), 408, None), (4, 6, 0, T(2024, 1, 1), 500, "server error")]
    base = make_lake(spark, crime_pages=pages)
    with pytest.raises(Exception, match="missing page"):
        lake.crime_page_fetch(spark, base).collect()
    with pytest.raises(Exception, match="missing page"):
        lake.crime_page_fetch(spark, base).count()
