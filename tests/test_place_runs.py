"""Runs of crimes at one place: the stream against a plain version, for deliveries in any order. All rows are made up for the tests."""

import datetime as dt
import math
import random

import pytest

from blotter.operators.versions import latest_version
from blotter.schemas import CRIME_REPORTS
from blotter.streaming.place_runs import PLACED_CRIMES, place_runs, streaming_place_runs
from tests.conftest import duckdb_frame
from tests.lake import T, crime, make_lake


def plain_runs(rows):
    """(cell, start, end, crimes, cases) from the newest version of every crime."""
    newest, places = {}, {}
    for r in sorted(rows, key=lambda r: r[11]):
        newest[r[0]] = r
    for r in newest.values():
        if None not in (r[1], r[2], r[9], r[10]) and math.isfinite(r[9]) and math.isfinite(r[10]):
            places.setdefault((math.floor(r[10] / 0.001), math.floor(r[9] / 0.001)), []).append((r[2], r[1]))
    found = set()
    for place, crimes in places.items():
        run = []
        for date, case in [*sorted(crimes), (T(9999, 1, 1), None)]:
            if run and date - run[-1][0] > dt.timedelta(days=14):
                if len({c for _, c in run}) >= 3:
                    found.add((*place, run[0][0], run[-1][0], len(run), len({c for _, c in run})))
                run = []
            run.append((date, case))
    return found


def deliveries(seed):
    rng = random.Random(seed)
    rows = [crime(rng.randrange(250), rng.choice([None, *[f"C{rng.randrange(80)}"] * 9]), T(2024, 1, 1) + dt.timedelta(days=rng.randrange(0, 400, 7)),
                  latitude=rng.choice([41.8, 41.8, 41.8005, 41.9, None, float("nan")]), updated_on=T(2025, 1, 1) + dt.timedelta(minutes=k))
            for k in range(400)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_deliveries_gives_the_same_runs(spark, tmp_path, seed):
    rows = deliveries(seed)
    base = make_lake(spark, crime_reports=rows[:150])
    for later in (rows[150:300], rows[300:] + rows[:20]):
        found = streaming_place_runs(spark, base, lake_dir=str(tmp_path))
        spark.createDataFrame(later, CRIME_REPORTS).coalesce(1).write.mode("append").parquet(f"{base}/crime_reports.parquet")
    found = streaming_place_runs(spark, base, lake_dir=str(tmp_path)).collect()
    expected = plain_runs(rows)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 3


def test_whole_table_at_once(spark, sf001):
    found = {tuple(r) for r in streaming_place_runs(spark, sf001).collect()}
    table = duckdb_frame(sf001, "SELECT * FROM crime_reports").astype(object)
    rows = [tuple(v if v == v and v is not None else None for v in r) for r in table.where(table.notna(), None).itertuples(index=False)]
    assert found == plain_runs(rows)


def test_no_crimes_have_no_runs(spark):
    assert streaming_place_runs(spark, make_lake(spark)).collect() == []


def test_runs_of_odd_rows_and_few_shuffles_of_cases(spark):
    rows = [(1, T(2024, 1, 1), "A", 5), (2, T(2024, 1, 15), "A", 5), (3, T(2024, 1, 15), None, 5), (4, T(2024, 1, 20), "B", 5), (4, T(2024, 1, 20), "B", 5),
            (5, T(2024, 3, 1), "C", 5), (6, None, "D", 5), (7, T(2024, 1, 16), "E", None), (8, T(1969, 12, 31), "F", 6), (9, T(1970, 1, 2), "G", 6)]
    crimes = spark.createDataFrame([(i, T(2024, 6, 1), case, date, cell, cell) for i, date, case, cell in rows], PLACED_CRIMES)
    found = place_runs(crimes, least_cases=2)
    assert sorted(tuple(r) for r in found.collect()) == [(5, 5, T(2024, 1, 1), T(2024, 1, 20), 5, 2), (6, 6, T(1969, 12, 31), T(1970, 1, 2), 2, 2)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("Exchange hashpartitioning" in line and "case_number" in line for line in plan.splitlines()) <= 1


def test_versions_of_a_batch_are_ranked_once(spark, monkeypatch):
    ranked = []
    monkeypatch.setattr("blotter.sources.parted.latest_version", lambda *args: ranked.append(args) or latest_version(*args))
    # The newest version of crime 1 lacks a position, so that none of its versions counts; crime 2 comes twice.
    rows = [crime(i, f"C{i}") for i in (1, 2, 2, 3, 4)] + [crime(1, "C1", latitude=float("inf"), updated_on=T(2024, 7, 1)), crime(5, None), crime(6, "C6", date=None)]
    found = streaming_place_runs(spark, make_lake(spark, crime_reports=rows))
    assert [tuple(r)[4:] for r in found.collect()] == [(3, 3)] and not ranked
