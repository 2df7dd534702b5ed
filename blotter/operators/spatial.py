"""Spatial joins and grids.

Points are matched to areas without comparing every point with every area: each
area is expanded to the grid cells its bounding box covers, each point falls in
one cell, and the two meet on an equi-join of the cell. Only candidates that
share a cell and pass the bounding-box test get the exact even-odd ring test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import bounding_box, point_in_polygons

# Grid cell edge in degrees for matching points to areas (about 2 km north-south).
DEFAULT_CELL = 0.02


def finite(coordinate: str) -> Column:
    """Whether a coordinate is a number other than NaN and the infinities; false for NULL."""
    return F.coalesce(F.abs(coordinate) < F.lit(float("inf")), F.lit(False))


def grid_cells(df: DataFrame, x: str = "longitude", y: str = "latitude", size: float = 0.01,
               out_x: str = "cell_x", out_y: str = "cell_y") -> DataFrame:
    """Add integer grid cell coordinates ``floor(x / size)``, ``floor(y / size)``."""
    return (df.withColumn(out_x, F.floor(F.col(x).cast("double") / F.lit(size)).cast("bigint"))
            .withColumn(out_y, F.floor(F.col(y).cast("double") / F.lit(size)).cast("bigint")))


def area_cells(areas: DataFrame, size: float = DEFAULT_CELL) -> DataFrame:
    """One row per (area, covered grid cell) with the area's bounding box, without its shape.

    Areas without geometry are dropped.
    """
    box = bounding_box(F.col("polygons"))
    with_box = areas.filter(F.col("polygons").isNotNull() & (F.size("polygons") > 0)).select(
        "feature_id", *[c.alias(n) for n, c in box.items()])
    cx = F.sequence(F.floor(F.col("min_x") / size).cast("bigint"), F.floor(F.col("max_x") / size).cast("bigint"))
    cy = F.sequence(F.floor(F.col("min_y") / size).cast("bigint"), F.floor(F.col("max_y") / size).cast("bigint"))
    return (with_box.withColumn("_cx", F.explode(cx)).withColumn("_cy", F.explode(cy)))


def points_beside_areas(points: DataFrame, areas: DataFrame, keys: list[str], x: str, y: str, size: float) -> DataFrame:
    """``keys`` of every point with each area near it, or with none, and whether the point is ``_inside``.

    Points meet narrow cell rows first; only those inside a bounding box then meet the
    shape, of which there is one row per area. Spark broadcasts either side by its size
    and splits a dense cell otherwise.
    """
    cells = area_cells(areas, size)
    pts = (points.select(*keys, F.col(x).alias("_x"), F.col(y).alias("_y"))
           .withColumn("_cx", F.floor(F.col("_x") / size).cast("bigint"))
           .withColumn("_cy", F.floor(F.col("_y") / size).cast("bigint")))
    px, py = F.col("_x"), F.col("_y")
    in_box = px.between(F.col("min_x"), F.col("max_x")) & py.between(F.col("min_y"), F.col("max_y"))
    near = pts.join(cells, ["_cx", "_cy"], "left").withColumn("feature_id", F.when(in_box, F.col("feature_id")))
    shapes = areas.select("feature_id", "polygons")
    inside = F.when(F.col("feature_id").isNotNull(), point_in_polygons(F.col("polygons"), px, py))
    return near.join(shapes, "feature_id", "left").select(*keys, "feature_id", inside.alias("_inside"))


def flag_points_in_areas(points: DataFrame, areas: DataFrame, keys: list[str], x: str = "longitude",
                         y: str = "latitude", out: str = "in_area", size: float = DEFAULT_CELL) -> DataFrame:
    """One row per distinct ``keys`` of ``points`` with whether the point lies in any area.

    ``keys`` must determine the point. Overlapping areas never duplicate a row, and
    points without a position are outside.
    """
    beside = points_beside_areas(points, areas, keys, x, y, size)
    return beside.groupBy(*keys).agg(F.coalesce(F.max("_inside"), F.lit(False)).alias(out))


def areas_of_points(points: DataFrame, areas: DataFrame, keys: list[str], x: str = "longitude",
                    y: str = "latitude", out: str = "areas", size: float = DEFAULT_CELL) -> DataFrame:
    """One row per distinct ``keys`` of ``points`` with the ids of all areas that hold the point."""
    beside = points_beside_areas(points, areas, keys, x, y, size)
    return beside.groupBy(*keys).agg(F.collect_set(F.when(F.col("_inside"), F.col("feature_id"))).alias(out))
