"""Fixed schemas of the raw tables and the prepared tables.

One schema per table, applied at the raw boundary; every later stage relies on
these names and types.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, MapType,
                               StringType, StructField, StructType, TimestampNTZType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CRIME_REPORTS = _struct(
    ("id", LongType()),
    ("case_number", StringType()),
    ("date", TimestampNTZType()),
    ("primary_type", StringType()),
    ("description", StringType()),
    ("location_description", StringType()),
    ("arrest", BooleanType()),
    ("district", IntegerType()),
    ("community_area", IntegerType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("updated_on", TimestampNTZType()),
)
CRIME_COLUMNS = CRIME_REPORTS.fieldNames()

# The ten columns the crime analyses keep (no source id, no version time).
CRIME_ANALYSED = ["case_number", "date", "primary_type", "description", "location_description",
                  "arrest", "district", "community_area", "latitude", "longitude"]

# Columns a crime must have filled to pass the quality test (besides arrest = true).
CRIME_REQUIRED = ["case_number", "primary_type", "district", "community_area", "latitude", "longitude"]

ARREST_RECORDS = _struct(
    ("cb_no", LongType()),
    ("case_number", StringType()),
    ("arrest_date", StringType()),
    ("race", StringType()),
    ("charge_1_description", StringType()),
    ("charge_1_type", StringType()),
    ("charge_1_class", StringType()),
)

ARRESTS = _struct(
    ("cb_no", LongType()),
    ("case_number", StringType()),
    ("arrest_date", TimestampNTZType()),
    ("race", StringType()),
    ("charge_1_description", StringType()),
    ("charge_1_type", StringType()),
    ("charge_1_class", StringType()),
)
ARREST_COLUMNS = ARRESTS.fieldNames()

# The six analysed arrest columns; all must be filled.
ARREST_ANALYSED = ["case_number", "arrest_date", "race", "charge_1_description", "charge_1_type",
                   "charge_1_class"]

AREA_INDICATORS = _struct(
    ("ca", StringType()),
    ("community_area_name", StringType()),
    ("percent_of_housing_crowded", DoubleType()),
    ("percent_households_below_poverty", DoubleType()),
    ("percent_aged_16_unemployed", DoubleType()),
    ("percent_aged_25_without_high_school_diploma", DoubleType()),
    ("percent_aged_under_18_or_over_64", DoubleType()),
    ("per_capita_income_", IntegerType()),
    ("hardship_index", StringType()),
)

# The seven socioeconomic measures of the indicator table, in table order.
INDICATOR_MEASURES = ["percent_of_housing_crowded", "percent_households_below_poverty",
                      "percent_aged_16_unemployed", "percent_aged_25_without_high_school_diploma",
                      "percent_aged_under_18_or_over_64", "per_capita_income_", "hardship_index"]

INDICATORS = _struct(
    ("community_area", IntegerType()),
    ("community_area_name", StringType()),
    ("percent_of_housing_crowded", DoubleType()),
    ("percent_households_below_poverty", DoubleType()),
    ("percent_aged_16_unemployed", DoubleType()),
    ("percent_aged_25_without_high_school_diploma", DoubleType()),
    ("percent_aged_under_18_or_over_64", DoubleType()),
    ("per_capita_income_", IntegerType()),
    ("hardship_index", IntegerType()),
)
INDICATOR_COLUMNS = INDICATORS.fieldNames()

CRIME_PAGES = _struct(
    ("page_id", LongType()),
    ("fetch_id", LongType()),
    ("page_offset", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

AREA_SHAPES = _struct(
    ("feature_id", LongType()),
    ("properties_json", StringType()),
    ("geometry_type", StringType()),
    ("coordinates_json", StringType()),
)

AREAS = _struct(
    ("feature_id", LongType()),
    ("properties", MapType(StringType(), StringType())),
    ("geometry_type", StringType()),
    ("polygons", ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))),
)

POLICE_DISTRICTS = _struct(
    ("district", IntegerType()),
    ("district_label", StringType()),
    ("coordinates_json", StringType()),
)

INGEST_WINDOWS = _struct(
    ("window_id", LongType()),
    ("dataset", StringType()),
    ("start_at", TimestampNTZType()),
    ("end_at", TimestampNTZType()),
    ("max_records", LongType()),
)

RAW_TABLES = {
    "crime_reports": CRIME_REPORTS,
    "arrest_records": ARREST_RECORDS,
    "crime_pages": CRIME_PAGES,
    "area_indicators": AREA_INDICATORS,
    "area_shapes": AREA_SHAPES,
    "police_districts": POLICE_DISTRICTS,
    "ingest_windows": INGEST_WINDOWS,
}
