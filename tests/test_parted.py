"""Current records in hash parts: merges rewrite what they touch, and reports read the table."""

import os

from blotter.plans import incident_reports, lake, prepared
from blotter.schemas import CRIME_REPORTS
from blotter.sources.parted import merge_parts, part_paths, read_parts
from tests.conftest import assert_same_rows, spark_frame
from tests.lake import T, crime, make_lake


def merge(spark, table, *rows):
    return {r["id"]: r["district"] for r in merge_parts(spark, table, spark.createDataFrame(list(rows), CRIME_REPORTS), CRIME_REPORTS, parts=8).collect()}


def test_a_changed_record_rewrites_one_part(spark, tmp_path):
    table = str(tmp_path / "current")
    assert read_parts(spark, table, CRIME_REPORTS) is None
    assert merge(spark, table, *[crime(i) for i in range(100)], crime(None)) == dict.fromkeys(range(100), 1)
    before = part_paths(spark, table)
    assert len(before) == 8

    assert merge(spark, table, crime(7, district=9, updated_on=T(2024, 7, 1)), crime(8, district=9, updated_on=T(2023, 1, 1)), crime(9, district=9))[7] == 9
    after = part_paths(spark, table)
    changed = {part for part in after if after[part] != before[part]}
    assert len(changed) == 1 and os.listdir(tmp_path / "current" / "version=000002") .count(f"_part={changed.pop()}") == 1
    assert {k: v for k, v in merge(spark, table).items() if v != 1} == {7: 9}  # older and equal versions change nothing
    assert part_paths(spark, table) == after


def test_an_unfinished_merge_is_not_read(spark, tmp_path):
    table = str(tmp_path / "current")
    merge(spark, table, crime(1), crime(2))
    merge(spark, table, crime(1, district=5, updated_on=T(2024, 7, 1)))
    os.remove(tmp_path / "current" / "version=000002" / "_SUCCESS")
    assert {r["district"] for r in read_parts(spark, table, CRIME_REPORTS).collect()} == {1}


def test_reports_read_the_maintained_table(spark):
    base = make_lake(spark, crime_reports=[crime(i % 50, district=i % 3 + 1, updated_on=T(2024, 6, 1 + i // 50)) for i in range(150)])
    expected = spark_frame(incident_reports.incidents_by_district(spark, base))
    lake.current_crimes_refresh(spark, base, lake_dir=base)
    assert_same_rows(spark_frame(incident_reports.incidents_by_district(spark, base)), expected, ordered=True)
    assert "Window" not in prepared.current_crimes(spark, base)._jdf.queryExecution().executedPlan().toString()
