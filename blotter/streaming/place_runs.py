"""Runs of crimes at one place, each soon after the last, kept current as records arrive.

Deliveries come in any order, late and corrected ones included, so no watermark closes a run.
Each micro-batch takes its newer records into a table of current crimes (see ``sources.parted``),
then works out again the runs of those places that gained, lost or changed a crime, and appends
them to a log. Readers take each place's newest entry. The table changes last, so a batch that
is repeated after a failure finds the same places and writes the same runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from blotter.functions.calendar import wall_micros
from blotter.operators.spatial import finite, grid_cells
from blotter.operators.versions import latest_version, merge_latest, newer_versions
from blotter.session import run_dir
from blotter.sources.parted import merge_parts, read_parts
from blotter.sources.tables import stored
from blotter.sources.versioned import path_exists
from blotter.streaming.sources import run_available, stream_table

DAY = 86_400_000_000
PLACE = ["cell_x", "cell_y"]
PLACED_CRIMES = StructType([
    StructField("id", LongType()), StructField("updated_on", TimestampNTZType()), StructField("case_number", StringType()),
    StructField("date", TimestampNTZType()), StructField("cell_x", LongType()), StructField("cell_y", LongType())])
RUNS_LOG = ("cell_x bigint, cell_y bigint, runs array<struct<run_start:timestamp_ntz,run_end:timestamp_ntz,n_crimes:bigint,n_cases:bigint>>, "
            "batch_id int, attempt string")


def placed_crimes(crimes: DataFrame, size: float) -> DataFrame:
    """Crimes with their grid cell; one that lacks a case, date or position gets no cell but still replaces its older versions."""
    counts = F.col("case_number").isNotNull() & F.col("date").isNotNull() & finite("latitude") & finite("longitude")
    cells = grid_cells(crimes, size=size)
    return cells.select("id", "updated_on", "case_number", "date", *(F.when(counts, F.col(c)).alias(c) for c in PLACE))


def place_runs(crimes: DataFrame, days: int = 14, least_cases: int = 3) -> DataFrame:
    """The longest series of crimes per place in which each comes at most ``days`` times 24 hours after the one before.

    All crimes of one place within a slot of ``days`` belong together, so only slots are put in
    order, not crimes, and a place with any number of crimes is counted in parallel. Cases are
    counted only in runs with enough crimes to have that many.
    """
    at = wall_micros("date")
    crimes = crimes.filter(F.col("cell_x").isNotNull()).select(*PLACE, F.floor(at / (days * DAY)).alias("_slot"), "case_number", "date")
    in_order, of_run = Window.partitionBy(*PLACE).orderBy("_slot"), Window.partitionBy(*PLACE, "_run")
    slots = crimes.groupBy(*PLACE, "_slot").agg(F.min("date").alias("_first"), F.max("date").alias("_last"), F.count(F.lit(1)).alias("_n"))
    apart = wall_micros("_first") - wall_micros(F.lag("_last").over(in_order)) > days * DAY
    slots = slots.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_run", F.sum("_apart").over(in_order))
    runs = slots.select(*PLACE, "_slot", F.min("_first").over(of_run).alias("run_start"), F.max("_last").over(of_run).alias("run_end"),
                        F.sum("_n").over(of_run).alias("n_crimes")).filter(F.col("n_crimes") >= least_cases)
    return (crimes.join(runs, [*PLACE, "_slot"]).groupBy(*PLACE, "run_start", "run_end", "n_crimes")
            .agg(F.count_distinct("case_number").alias("n_cases")).filter(F.col("n_cases") >= least_cases))


def streaming_place_runs(spark: SparkSession, base_dir: str, lake_dir: str | None = None, size: float = 0.001, days: int = 14,
                         least_cases: int = 3, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs of crimes with at least three cases in one cell of the map, maintained as records arrive.

    Shows where trouble is building up. A late crime can join two runs; a corrected one counts
    only as its newest version says.
    """
    lake = (lake_dir or run_dir(spark, "place_runs")).rstrip("/")
    table, log = f"{lake}/placed_crimes", f"{lake}/place_runs"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        updates = stored(latest_version(placed_crimes(batch, size)), "place_runs")
        current = read_parts(spark, table, PLACED_CRIMES)
        changed = updates
        if current is not None:
            changed = updates.unionByName(current).join(newer_versions(current, updates).select("id"), "id", "left_semi")
        places = stored(changed.select(*PLACE).filter(F.col("cell_x").isNotNull()).distinct(), "place_runs")
        # The first crimes are all at places that changed.
        crimes = updates if current is None else merge_latest(current, updates).join(places, PLACE, "left_semi")
        runs = place_runs(crimes, days, least_cases)
        # A place that has no run any more gets an empty list.
        found = runs.groupBy(*PLACE).agg(F.collect_list(F.struct("run_start", "run_end", "n_crimes", "n_cases")).alias("runs"))
        (places.join(found, PLACE, "left").withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(uuid.uuid4().hex))
         .write.mode("append").parquet(log))
        merge_parts(spark, table, updates, PLACED_CRIMES, one_version=True)

    run_available(stream_table(spark, base_dir, "crime_reports", max_files_per_trigger).writeStream.foreachBatch(write_batch),
                  f"{lake}/_checkpoints/place_runs")
    entries = spark.read.schema(RUNS_LOG).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], RUNS_LOG)
    newest = F.row_number().over(Window.partitionBy(*PLACE).orderBy(F.desc("batch_id"), F.desc("attempt")))
    return entries.withColumn("_newest", newest).filter("_newest = 1").select(*PLACE, F.inline("runs"))
