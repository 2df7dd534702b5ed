"""The command line runs a named job and writes its result."""

import inspect

from blotter import __main__ as cli
from blotter.jobs import JOBS


def test_every_job_takes_spark_and_a_lake_folder():
    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "base_dir"], name


def test_run_writes_the_result(spark, sf001, tmp_path):
    out = str(tmp_path / "result")
    assert cli.main(["run", "cases_by_district", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert cli.main(["run", "incidents_by_district", sf001, "--out", str(tmp_path / "csv"), "--format", "csv"]) == 0


def test_parameters_are_typed():
    assert cli.parse_params(["max_records=500", "start=2024-01-01T00:00:00", "size=0.05", "arrests_only=false"]) == {
        "max_records": 500, "start": __import__("datetime").datetime(2024, 1, 1), "size": 0.05, "arrests_only": False}


def test_run_passes_parameters(spark, sf001, tmp_path):
    out = str(tmp_path / "capped")
    assert cli.main(["run", "crime_window_ingest", sf001, "--lake", str(tmp_path / "lake"), "--out", out,
                     "--param", "max_records=25"]) == 0
    assert spark.read.parquet(out).count() == 25
