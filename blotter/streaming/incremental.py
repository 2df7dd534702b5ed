"""Incremental landing of newly delivered crime and arrest rows.

Each delivered row that passes the quality test is appended exactly once to the
landed table. The parquet file sink records committed files in its metadata log
and the checkpoint records consumed input files, so a restart or a rerun with
nothing new adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.quality import arrest_rules, crime_rules, parse_arrest_times, passes
from blotter.plans.prepared import PREPARED_SQL
from blotter.schemas import ARRESTS, CRIME_REPORTS
from blotter.session import run_dir
from blotter.streaming.sources import run_available, stream_table


def land_stream(spark: SparkSession, rows: DataFrame, lake: str, name: str) -> str:
    """Append a filtered delivery stream to ``{lake}/{name}``; return the table path."""
    path = f"{lake}/{name}"
    run_available(rows.writeStream.format("parquet").option("path", path), f"{lake}/_checkpoints/{name}")
    return path


def crime_incremental_ingest(spark: SparkSession, base_dir: str, lake_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Land newly delivered crime rows that pass the quality test; return the landed table.

    Repeated deliveries stay as delivered (one landed row per delivered row).
    """
    lake = (lake_dir or run_dir(spark, "crime_incremental")).rstrip("/")
    rows = stream_table(spark, base_dir, "crime_reports", max_files_per_trigger).filter(passes(crime_rules()))
    return spark.read.schema(CRIME_REPORTS).parquet(land_stream(spark, rows, lake, "landed_crimes"))


def arrest_incremental_ingest(spark: SparkSession, base_dir: str, lake_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Land newly delivered arrest rows with parsed times and complete fields."""
    lake = (lake_dir or run_dir(spark, "arrest_incremental")).rstrip("/")
    deliveries = stream_table(spark, base_dir, "arrest_records", max_files_per_trigger)
    rows = parse_arrest_times(deliveries).filter(passes(arrest_rules()))
    return spark.read.schema(ARRESTS).parquet(land_stream(spark, rows, lake, "landed_arrests"))


# Reference SQL (DuckDB): the landed tables equal the batch filters of every delivered row.
CRIME_INCREMENTAL_INGEST_SQL = """
SELECT * FROM crime_reports
WHERE case_number IS NOT NULL AND primary_type IS NOT NULL AND district IS NOT NULL
  AND community_area IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND arrest IS TRUE
"""

ARREST_INCREMENTAL_INGEST_SQL = PREPARED_SQL + """
SELECT * FROM parsed_arrests
WHERE case_number IS NOT NULL AND arrest_date IS NOT NULL AND race IS NOT NULL
  AND charge_1_description IS NOT NULL AND charge_1_type IS NOT NULL AND charge_1_class IS NOT NULL
"""
