"""Every named job, for the command line and for schedulers that run jobs by name.

A job is a public function of the modules below that takes the session and the folder of raw tables.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import case_reports, incident_reports, indicator_reports, ingest, lake, outlook, profiles, records
from blotter.plans import spatial_reports, trends
from blotter.streaming import enrichment, incremental, latest_counts, place_runs

MODULES = [case_reports, incident_reports, trends, outlook, indicator_reports, profiles, records, spatial_reports, ingest, lake,
           enrichment, incremental, latest_counts, place_runs]


def is_job(function: object, module: object) -> bool:
    return (inspect.isfunction(function) and function.__module__ == module.__name__ and not function.__name__.startswith("_")
            and list(inspect.signature(function).parameters)[:2] == ["spark", "base_dir"])


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function for module in MODULES for name, function in vars(module).items() if is_job(function, module)}


def run_job(spark: SparkSession, name: str, base_dir: str, **parameters) -> DataFrame:
    """Run one named job over the lake folder ``base_dir``."""
    if name not in JOBS:
        raise KeyError(f"unknown job {name!r}; known: {', '.join(sorted(JOBS))}")
    return JOBS[name](spark, base_dir, **parameters)
