"""Area shapes: parsing stored GeoJSON parts and storing features one per line.

Polygon and MultiPolygon coordinates nest to different depths; both are brought
to one ``array<array<array<array<double>>>>`` (polygon, ring, point, [lon, lat])
so later geometry works on a single type. One feature per line keeps the stored
copy splittable across tasks, unlike a single multi-line FeatureCollection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from blotter.schemas import AREAS

POLYGONS_TYPE = AREAS["polygons"].dataType
PROPERTIES_TYPE = MapType(StringType(), StringType())


def uniform_polygons(geometry_type: F.Column, coordinates_json: F.Column) -> F.Column:
    """Parse coordinates text as a list of polygons; a Polygon becomes a one-element list."""
    text = F.when(geometry_type == "Polygon", F.concat(F.lit("["), coordinates_json, F.lit("]"))) \
        .when(geometry_type == "MultiPolygon", coordinates_json)
    return F.from_json(text, POLYGONS_TYPE)


def parse_area_shapes(area_shapes: DataFrame) -> DataFrame:
    """One row per feature: id, properties map, geometry type and uniform polygons."""
    return area_shapes.select(
        "feature_id",
        F.from_json("properties_json", PROPERTIES_TYPE).alias("properties"),
        "geometry_type",
        uniform_polygons(F.col("geometry_type"), F.col("coordinates_json")).alias("polygons"))


def _geometry_json(geometry_type: F.Column, polygons: F.Column) -> F.Column:
    """GeoJSON geometry text: a Polygon stores its single polygon, a MultiPolygon all parts.

    A feature with a type but no coordinates keeps its type with null coordinates;
    a feature without a type has a null geometry.
    """
    coordinates = F.when(geometry_type == "Polygon", F.to_json(polygons[0])).otherwise(F.to_json(polygons))
    text = F.concat(F.lit('{"type":"'), geometry_type, F.lit('","coordinates":'),
                    F.coalesce(coordinates, F.lit("null")), F.lit("}"))
    return F.coalesce(text, F.lit("null"))


def write_features(areas: DataFrame, path: str) -> None:
    """Write one GeoJSON Feature per line to a new folder ``path`` (an existing path is an error)."""
    line = F.concat(F.lit('{"type":"Feature","id":'), F.col("feature_id").cast("string"),
                    F.lit(',"properties":'), F.coalesce(F.to_json("properties"), F.lit("null")),
                    F.lit(',"geometry":'), _geometry_json(F.col("geometry_type"), F.col("polygons")), F.lit("}"))
    areas.select(line.alias("value")).write.mode("errorifexists").text(path)


FEATURE_LINE = StructType([
    StructField("id", LongType(), True),
    StructField("properties", PROPERTIES_TYPE, True),
    StructField("geometry", StructType([StructField("type", StringType(), True),
                                        StructField("coordinates", StringType(), True)]), True),
])


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read features stored one per line back into the uniform area schema."""
    parsed = spark.read.text(path).select(F.from_json("value", FEATURE_LINE).alias("f"))
    return parsed.select(
        F.col("f.id").alias("feature_id"), F.col("f.properties").alias("properties"),
        F.col("f.geometry.type").alias("geometry_type"),
        uniform_polygons(F.col("f.geometry.type"), F.col("f.geometry.coordinates")).alias("polygons"))
