"""Spatial summaries: density grids, disadvantaged-area flags and district maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.near_repeats import near_repeats
from blotter.operators.scaling import minmax_scale
from blotter.operators.spatial import areas_of_points, finite, flag_points_in_areas, grid_cells
from blotter.plans.prepared import PREPARED_SQL, arrests, crimes, current_crimes
from blotter.session import run_dir
from blotter.sources.geojson import parse_area_shapes, uniform_polygons
from blotter.sources.tables import read_table, stored
from blotter.sources.versioned import next_version_path


def density_grid(spark: SparkSession, base_dir: str, size: float = 0.01) -> DataFrame:
    """Crimes per latitude-longitude cell of ``size`` degrees, the table behind a heat map."""
    cells = grid_cells(crimes(spark, base_dir), size=size)
    return cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("count")).orderBy("cell_x", "cell_y")


def disadvantaged_area_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each enriched row flagged when its crime location lies in a disadvantaged area.

    Flags are computed once per crime, then carried through the crime-arrest join,
    so the crime versions are read and de-duplicated once. Enriched rows are the
    crime-arrest pairs (indicators hold at most one row per area), so the pairs
    give exactly one row per enriched row.
    """
    areas = parse_area_shapes(read_table(spark, base_dir, "area_shapes"))
    located = crimes(spark, base_dir).select("id", "case_number", "longitude", "latitude")
    flagged = flag_points_in_areas(located, areas, ["id", "case_number"], out="in_disadvantaged_area")
    bookings = arrests(spark, base_dir).select("case_number", "cb_no")
    return flagged.join(bookings, "case_number", "inner").select("id", "cb_no", "in_disadvantaged_area")


def disadvantaged_vs_other_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district, crimes inside at least one disadvantaged area against the rest."""
    areas = parse_area_shapes(read_table(spark, base_dir, "area_shapes"))
    flags = flag_points_in_areas(crimes(spark, base_dir).select("id", "district", "longitude", "latitude"),
                                 areas, ["id", "district"], out="inside")
    out = flags.groupBy("district").agg(F.count_if("inside").cast("bigint").alias("inside_count"),
                                        F.count_if(~F.col("inside")).cast("bigint").alias("outside_count"))
    share = F.col("inside_count") / (F.col("inside_count") + F.col("outside_count"))
    return out.withColumn("inside_share", share).orderBy(F.col("district").asc_nulls_last())


def district_choropleth_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crime counts and min-max scaled values attached to each police district shape."""
    counts = crimes(spark, base_dir).groupBy("district").agg(F.count(F.lit(1)).alias("incident_count"))
    shapes = read_table(spark, base_dir, "police_districts")
    joined = (shapes.join(counts, "district", "left")
              .withColumn("incident_count", F.coalesce("incident_count", F.lit(0)).cast("bigint")))
    return (minmax_scale(joined, "incident_count")
            .select("district", "district_label", "incident_count", "scaled", "coordinates_json")
            .orderBy("district"))


def repeat_location_hotspots(spark: SparkSession, base_dir: str, size: float = 0.01) -> DataFrame:
    """Grid cells that are crime hotspots for three or more months in a row, to show where crime persists.

    A cell is hot in a month when fewer than 1% of the cells with a crime in that month have
    more; equal counts are hot together. Months are ranked by how many cells share a count,
    not cell by cell, so no month is sorted in one task.
    """
    located = crimes(spark, base_dir).filter(F.col("date").isNotNull() & finite("latitude") & finite("longitude"))
    month = F.year("date") * 12 + F.month("date") - 1
    counts = grid_cells(located, size=size).groupBy("cell_x", "cell_y", month.alias("_month")).agg(F.count(F.lit(1)).alias("_n"))
    levels = counts.groupBy("_month", "_n").agg(F.count(F.lit(1)).alias("_cells"))
    by_month = Window.partitionBy("_month")
    above = F.coalesce(F.sum("_cells").over(by_month.orderBy(F.desc("_n")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hot = (levels.withColumn("_above", above).withColumn("_all", F.sum("_cells").over(by_month))
           .filter(F.col("_above") * 100 < F.col("_all")).select("_month", "_n"))
    # Months in a row share the difference between month and rank.
    run = F.col("_month") - F.row_number().over(Window.partitionBy("cell_x", "cell_y").orderBy("_month"))
    runs = (counts.join(hot, ["_month", "_n"], "left_semi").withColumn("_run", run).groupBy("cell_x", "cell_y", "_run")
            .agg(F.count(F.lit(1)).alias("_length"), F.max("_month").alias("_last")))
    last = F.max(F.when(F.col("_length") >= 3, F.col("_last")))
    return (runs.groupBy("cell_x", "cell_y")
            .agg(F.sum("_length").cast("int").alias("hot_months"), F.max("_length").cast("int").alias("longest_run"), last.alias("_last"))
            .filter("longest_run >= 3")
            .select("cell_x", "cell_y", "hot_months", "longest_run",
                    F.make_date(F.floor(F.col("_last") / 12).cast("int"), F.col("_last") % 12 + 1, F.lit(1)).alias("latest_run_end")))


def near_repeat_crimes(spark: SparkSession, base_dir: str, metres: float = 200, days: int = 14) -> DataFrame:
    """Per crime type, how many crimes follow another of that type close by and soon after.

    Types with many near repeats call for quick follow-up patrols. Offences of one case don't
    count as repeats of each other; arrests don't matter.
    """
    facts = ["primary_type", "case_number", "date", "latitude", "longitude"]
    located = current_crimes(spark, base_dir).select(*facts).dropna().filter(
        finite("latitude") & finite("longitude"))
    # Offences that agree in all of these are repeats or not together.
    events = stored(located.groupBy(*facts).agg(F.count(F.lit(1)).alias("_n")), "near_repeats")
    repeats = near_repeats(events, "primary_type", "case_number", "date", metres=metres, days=days)
    return (events.select("primary_type", "_n", F.lit(0).alias("_repeats"))
            .unionByName(repeats.select("primary_type", F.lit(0).alias("_n"), F.col("_n").alias("_repeats")))
            .groupBy("primary_type").agg(F.sum("_n").alias("n_crimes"), F.sum("_repeats").alias("n_near_repeats"))
            .withColumn("repeat_share", F.col("n_near_repeats") / F.col("n_crimes")).orderBy("primary_type"))


def district_repair(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Crimes whose police district is missing or doesn't hold their location, with the district that does.

    A district is proposed if it is the only one around the location. Also stores all current
    crimes as the next version of ``repaired_crimes`` in the lake, with missing districts filled
    in where one is proposed; recorded districts stay as they are. A crime whose district has no
    shape can't be checked and isn't listed.
    """
    shapes = read_table(spark, base_dir, "police_districts").select(
        F.col("district").alias("feature_id"), uniform_polygons(F.lit("Polygon"), F.col("coordinates_json")).alias("polygons"))
    current = stored(current_crimes(spark, base_dir), "district_repair")
    located = current.filter(finite("latitude") & finite("longitude"))
    around = areas_of_points(located, shapes, ["id", "district"])
    drawn = shapes.filter(F.size("polygons") > 0).select(F.col("feature_id").alias("district"), F.lit(True).alias("_drawn")).distinct()
    contradicted = F.col("_drawn") & ~F.array_contains("areas", F.col("district"))
    findings = stored(around.join(drawn, "district", "left").filter(F.col("district").isNull() | contradicted).select(
        "id", "district", F.when(F.size("areas") == 1, F.col("areas")[0]).alias("proposed_district")), "district_repair")
    filled = findings.filter("district is null and proposed_district is not null").select("id", "proposed_district")
    repaired = current.join(filled, "id", "left").withColumn("district", F.coalesce("district", "proposed_district")).select(*current.columns)
    lake = (lake_dir or run_dir(spark, "repaired_crimes")).rstrip("/")
    repaired.write.mode("errorifexists").parquet(next_version_path(spark, f"{lake}/repaired_crimes"))
    return findings


# Reference SQL (DuckDB).
DENSITY_GRID_SQL = PREPARED_SQL + """
SELECT CAST(floor(longitude / 0.01) AS BIGINT) AS cell_x, CAST(floor(latitude / 0.01) AS BIGINT) AS cell_y,
       count(*) AS count
FROM crimes GROUP BY 1, 2 ORDER BY 1, 2
"""

DISTRICT_CHOROPLETH_TABLE_SQL = PREPARED_SQL + """
, counts AS (SELECT district, count(*) AS n FROM crimes GROUP BY 1),
j AS (SELECT d.district, d.district_label, CAST(coalesce(c.n, 0) AS BIGINT) AS incident_count, d.coordinates_json
      FROM police_districts d LEFT JOIN counts c USING (district))
SELECT district, district_label, incident_count,
       CASE WHEN max(incident_count) OVER () = min(incident_count) OVER () THEN NULL
            ELSE (incident_count - min(incident_count) OVER ()) / (max(incident_count) OVER ()
                 - min(incident_count) OVER ()) END AS scaled,
       coordinates_json
FROM j ORDER BY district
"""
