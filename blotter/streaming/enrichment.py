"""Incremental crime-arrest enrichment.

Crimes and arrests arrive as two streams; either side of a pair may come first and
an arrest may come years after its crime, so the stream-stream join on case number
keeps both sides in state without a time bound. Every crime version is also
logged. The current enriched table is the logged pairs whose crime version is the
latest one for its id and passes the quality test, with indicators attached: a
newer crime version thereby replaces the pairs of the older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.joins import attach_indicators
from blotter.operators.quality import arrest_rules, crime_rules, parse_arrest_times, passes
from blotter.plans.prepared import ENRICHED_SQL, indicators
from blotter.schemas import ARREST_COLUMNS
from blotter.session import run_dir
from blotter.streaming.sources import run_available, stream_table

CASE_CRIME_COLUMNS = ["case_number", "id", "date", "primary_type", "description", "location_description", "arrest",
                      "district", "community_area", "latitude", "longitude"]


def current_pairs(versions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs whose crime version is the latest of its id and passes the quality test."""
    latest = Window.partitionBy("id").orderBy(F.col("updated_on").desc())
    current = (versions.withColumn("_r", F.row_number().over(latest)).filter("_r = 1 AND passes")
               .select("id", "updated_on"))
    kept = pairs.join(current, ["id", "updated_on"], "left_semi").select(*pairs.columns)
    return kept.dropDuplicates(["id", "cb_no"]).drop("updated_on")


def streaming_case_enrichment(spark: SparkSession, base_dir: str, lake_dir: str | None = None,
                              max_files_per_trigger: int | None = None,
                              state_partitions: int | None = None, splits: int = 4) -> DataFrame:
    """Join arriving crimes and arrests on case number and keep the enriched table current.

    The crimes of one case are dealt over ``splits`` tasks, so a case number with a large share of all
    rows doesn't fill one; the state holds each arrest as many times. A checkpoint keeps its number.
    """
    lake = (lake_dir or run_dir(spark, "case_enrichment_stream")).rstrip("/")
    crimes = stream_table(spark, base_dir, "crime_reports", max_files_per_trigger)
    versions = crimes.select("id", "updated_on", passes(crime_rules()).alias("passes"))
    run_available(versions.writeStream.format("parquet").option("path", f"{lake}/crime_versions"),
                  f"{lake}/_checkpoints/crime_versions")

    # Only complete crimes can be in the result, and a repeated delivery adds no pair: neither enters the join's state.
    crime_side = (crimes.filter(passes(crime_rules())).select(*CASE_CRIME_COLUMNS, "updated_on")
                  .dropDuplicates(["id", "updated_on"]))
    arrest_side = (parse_arrest_times(stream_table(spark, base_dir, "arrest_records", max_files_per_trigger))
                   .filter(passes(arrest_rules())).select(*ARREST_COLUMNS).dropDuplicates(["cb_no"]))
    c = crime_side.withColumn("_split", F.pmod(F.xxhash64("id"), F.lit(splits)).cast("int")).alias("c")
    a = arrest_side.withColumn("_split", F.explode(F.sequence(F.lit(0), F.lit(splits - 1)))).alias("a")
    pairs = c.join(a, [F.col(f"c.{x}") == F.col(f"a.{x}") for x in ("case_number", "_split")], "inner").select(
        *[F.col(f"c.{x}") for x in CASE_CRIME_COLUMNS], "c.updated_on",
        *[F.col(f"a.{x}") for x in ARREST_COLUMNS if x != "case_number"])
    run_available(pairs.writeStream.format("parquet").option("path", f"{lake}/pairs"), f"{lake}/_checkpoints/pairs",
                  spark, state_partitions)

    cases = current_pairs(spark.read.parquet(f"{lake}/crime_versions"), spark.read.parquet(f"{lake}/pairs"))
    return attach_indicators(cases, indicators(spark, base_dir))


# Reference SQL (DuckDB): the current enriched table equals the batch build.
STREAMING_CASE_ENRICHMENT_SQL = ENRICHED_SQL
