"""Data-quality profiles of the stored and prepared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import calendar_parts
from blotter.functions.parsing import parse_wall_clock
from blotter.operators.profiling import (column_kinds as profile_column_kinds, distinct_count_with_null,
                                         null_counts_long as profile_nulls_long,
                                         null_counts_wide as profile_nulls_wide)
from blotter.operators.quality import (arrest_rules, crime_rules, distinct_arrest_records, parse_arrest_times,
                                       passes, rejection_counts)
from blotter.plans.prepared import PREPARED_SQL, arrest_side, current_crimes, indicators
from blotter.sources.tables import read_table


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of the stored tables and of each prepared table.

    Crimes are versioned once and reduced to counts per (case number, area,
    passes the quality test); arrests are reduced once to distinct bookings per
    case number. Those two aggregates give the counts of current crimes, crimes,
    arrests, cases (per-case counts multiplied) and enriched rows (cases per area
    times the indicator rows of that area), so no pair is materialised.
    """
    stored = {name: read_table(spark, base_dir, name) for name in ("crime_reports", "arrest_records", "area_indicators")}
    counts = {name: df.agg(F.count(F.lit(1)).alias("n_rows")) for name, df in stored.items()}
    widths = {name: len(df.columns) for name, df in stored.items()}

    crime_agg = current_crimes(spark, base_dir).groupBy(
        "case_number", "community_area", passes(crime_rules()).alias("_ok")).agg(F.count(F.lit(1)).alias("_nc"))
    arrest_agg = arrest_side(spark, base_dir).groupBy("case_number").agg(F.count_distinct("cb_no").alias("_na"))
    ind = indicators(spark, base_dir)
    area_rows = (ind.filter(F.col("community_area").isNotNull())
                 .groupBy("community_area").agg(F.count(F.lit(1)).alias("_k")))
    pairs = (crime_agg.filter("_ok").join(arrest_agg, "case_number", "inner")
             .groupBy("community_area").agg(F.sum(F.col("_nc") * F.col("_na")).alias("pairs")))

    counts["current_crimes"] = crime_agg.agg(F.sum("_nc").alias("n_rows"))
    counts["crimes"] = crime_agg.filter("_ok").agg(F.sum("_nc").alias("n_rows"))
    counts["arrests"] = arrest_agg.agg(F.sum("_na").alias("n_rows"))
    counts["indicators"] = ind.agg(F.count(F.lit(1)).alias("n_rows"))
    counts["cases"] = pairs.agg(F.sum("pairs").alias("n_rows"))
    counts["enriched"] = (pairs.join(area_rows, "community_area", "left")
                          .agg(F.sum(F.col("pairs") * F.coalesce("_k", F.lit(1))).alias("n_rows")))
    widths.update({"current_crimes": 12, "crimes": 12, "arrests": 7, "indicators": 9, "cases": 17, "enriched": 25})
    return table_shapes_from_counts(counts, widths)


def table_shapes_from_counts(counts: dict[str, DataFrame], widths: dict[str, int]) -> DataFrame:
    """Stack one-row count frames into ``table_name, n_rows, n_columns`` in the given order."""
    parts = [df.select(F.lit(i).alias("_pos"), F.lit(name).alias("table_name"),
                       F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                       F.lit(widths[name]).cast("int").alias("n_columns"))
             for i, (name, df) in enumerate(counts.items())]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("_pos").drop("_pos")


def community_area_distinct_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct community-area values among stored crime rows, NULL counting as one value."""
    return distinct_count_with_null(read_table(spark, base_dir, "crime_reports"), "community_area")


def null_counts_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs per column of the stored arrest rows, one row per column, most first."""
    return profile_nulls_long(read_table(spark, base_dir, "arrest_records"))


def null_counts_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs per column of the stored crime rows, in one row."""
    return profile_nulls_wide(read_table(spark, base_dir, "crime_reports"))


def column_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each indicator column profiled by its values and classed numeric or categorical."""
    return profile_column_kinds(read_table(spark, base_dir, "area_indicators"))


def quality_filter_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records failing each quality rule, and those passing all, for crimes and arrests."""
    crime_part = rejection_counts(current_crimes(spark, base_dir), crime_rules(), "crimes")
    bookings = parse_arrest_times(distinct_arrest_records(read_table(spark, base_dir, "arrest_records")))
    arrest_part = rejection_counts(bookings, arrest_rules(), "arrests")
    return crime_part.unionByName(arrest_part)


def calendar_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts, names and month keys of every current crime's occurrence time."""
    parts = calendar_parts("date")
    return current_crimes(spark, base_dir).select("id", *[c.alias(n) for n, c in parts.items()])


def arrest_date_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every booking's stored arrest time text and its parsed wall-clock timestamp."""
    bookings = distinct_arrest_records(read_table(spark, base_dir, "arrest_records"))
    return bookings.select("cb_no", F.col("arrest_date").alias("arrest_date_text"),
                           parse_wall_clock("arrest_date").alias("arrest_ts"))


# Reference SQL (DuckDB).
TABLE_SHAPE_SQL = PREPARED_SQL + """
SELECT * FROM (VALUES
    ('crime_reports', (SELECT count(*) FROM crime_reports), 12),
    ('arrest_records', (SELECT count(*) FROM arrest_records), 7),
    ('area_indicators', (SELECT count(*) FROM area_indicators), 9),
    ('current_crimes', (SELECT count(*) FROM current_crimes), 12),
    ('crimes', (SELECT count(*) FROM crimes), 12),
    ('arrests', (SELECT count(*) FROM arrests), 7),
    ('indicators', (SELECT count(*) FROM indicators), 9),
    ('cases', (SELECT count(*) FROM cases), 17),
    ('enriched', (SELECT count(*) FROM enriched), 25)) AS t(table_name, n_rows, n_columns)
"""

COMMUNITY_AREA_DISTINCT_COUNT_SQL = """
SELECT CAST(count(DISTINCT community_area) + max(CASE WHEN community_area IS NULL THEN 1 ELSE 0 END) AS BIGINT)
       AS n_distinct
FROM crime_reports
"""

NULL_COUNTS_LONG_SQL = """
SELECT columnLabel, NullCounts FROM (
    UNPIVOT (SELECT count(*) FILTER (WHERE cb_no IS NULL) AS cb_no,
                    count(*) FILTER (WHERE case_number IS NULL) AS case_number,
                    count(*) FILTER (WHERE arrest_date IS NULL) AS arrest_date,
                    count(*) FILTER (WHERE race IS NULL) AS race,
                    count(*) FILTER (WHERE charge_1_description IS NULL) AS charge_1_description,
                    count(*) FILTER (WHERE charge_1_type IS NULL) AS charge_1_type,
                    count(*) FILTER (WHERE charge_1_class IS NULL) AS charge_1_class
             FROM arrest_records)
    ON COLUMNS(*) INTO NAME columnLabel VALUE NullCounts)
ORDER BY NullCounts DESC, columnLabel
"""

NULL_COUNTS_WIDE_SQL = """
SELECT count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE case_number IS NULL) AS case_number,
       count(*) FILTER (WHERE date IS NULL) AS date, count(*) FILTER (WHERE primary_type IS NULL) AS primary_type,
       count(*) FILTER (WHERE description IS NULL) AS description,
       count(*) FILTER (WHERE location_description IS NULL) AS location_description,
       count(*) FILTER (WHERE arrest IS NULL) AS arrest, count(*) FILTER (WHERE district IS NULL) AS district,
       count(*) FILTER (WHERE community_area IS NULL) AS community_area,
       count(*) FILTER (WHERE latitude IS NULL) AS latitude, count(*) FILTER (WHERE longitude IS NULL) AS longitude,
       count(*) FILTER (WHERE updated_on IS NULL) AS updated_on
FROM crime_reports
"""

QUALITY_FILTER_REJECTIONS_SQL = PREPARED_SQL + """
, bookings AS (SELECT DISTINCT ON (cb_no) * FROM parsed_arrests)
SELECT 'crimes' AS dataset, rule, n_rows FROM (
    SELECT 1 AS pos, 'case_number_null' AS rule, count(*) FILTER (WHERE case_number IS NULL) AS n_rows FROM current_crimes
    UNION ALL SELECT 2, 'primary_type_null', count(*) FILTER (WHERE primary_type IS NULL) FROM current_crimes
    UNION ALL SELECT 3, 'district_null', count(*) FILTER (WHERE district IS NULL) FROM current_crimes
    UNION ALL SELECT 4, 'community_area_null', count(*) FILTER (WHERE community_area IS NULL) FROM current_crimes
    UNION ALL SELECT 5, 'latitude_null', count(*) FILTER (WHERE latitude IS NULL) FROM current_crimes
    UNION ALL SELECT 6, 'longitude_null', count(*) FILTER (WHERE longitude IS NULL) FROM current_crimes
    UNION ALL SELECT 7, 'arrest_not_true', count(*) FILTER (WHERE arrest IS NOT TRUE) FROM current_crimes
    UNION ALL SELECT 8, 'kept', count(*) FROM crimes)
UNION ALL
SELECT 'arrests', rule, n_rows FROM (
    SELECT 'case_number_null' AS rule, count(*) FILTER (WHERE case_number IS NULL) AS n_rows FROM bookings
    UNION ALL SELECT 'arrest_date_null', count(*) FILTER (WHERE arrest_date IS NULL) FROM bookings
    UNION ALL SELECT 'race_null', count(*) FILTER (WHERE race IS NULL) FROM bookings
    UNION ALL SELECT 'charge_1_description_null', count(*) FILTER (WHERE charge_1_description IS NULL) FROM bookings
    UNION ALL SELECT 'charge_1_type_null', count(*) FILTER (WHERE charge_1_type IS NULL) FROM bookings
    UNION ALL SELECT 'charge_1_class_null', count(*) FILTER (WHERE charge_1_class IS NULL) FROM bookings
    UNION ALL SELECT 'kept', count(*) FROM arrests)
"""

CALENDAR_COLUMNS_SQL = PREPARED_SQL + """
SELECT id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(day(date) AS INTEGER) AS day_of_month,
       coalesce(dayname(date), 'Unknown') AS day_name, strftime(date, '%b') AS month_name,
       strftime(date, '%Y-%m') AS year_month, CAST(date_trunc('month', date) AS DATE) AS month_start
FROM current_crimes
"""

ARREST_DATE_PARSE_SQL = r"""
SELECT DISTINCT ON (cb_no) cb_no, arrest_date AS arrest_date_text,
       CASE WHEN regexp_full_match(trim(arrest_date), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(replace(trim(arrest_date), 'T', ' ') AS TIMESTAMP) END AS arrest_ts
FROM arrest_records
"""

COLUMN_KINDS_SQL = r"""
WITH t AS (SELECT * FROM area_indicators),
long AS (
    SELECT 1 AS pos, 'ca' AS col, 'string' AS declared_type, CAST(ca AS VARCHAR) AS v FROM t
    UNION ALL SELECT 2, 'community_area_name', 'string', CAST(community_area_name AS VARCHAR) FROM t
    UNION ALL SELECT 3, 'percent_of_housing_crowded', 'double', CAST(percent_of_housing_crowded AS VARCHAR) FROM t
    UNION ALL SELECT 4, 'percent_households_below_poverty', 'double',
                     CAST(percent_households_below_poverty AS VARCHAR) FROM t
    UNION ALL SELECT 5, 'percent_aged_16_unemployed', 'double', CAST(percent_aged_16_unemployed AS VARCHAR) FROM t
    UNION ALL SELECT 6, 'percent_aged_25_without_high_school_diploma', 'double',
                     CAST(percent_aged_25_without_high_school_diploma AS VARCHAR) FROM t
    UNION ALL SELECT 7, 'percent_aged_under_18_or_over_64', 'double',
                     CAST(percent_aged_under_18_or_over_64 AS VARCHAR) FROM t
    UNION ALL SELECT 8, 'per_capita_income_', 'int', CAST(per_capita_income_ AS VARCHAR) FROM t
    UNION ALL SELECT 9, 'hardship_index', 'string', CAST(hardship_index AS VARCHAR) FROM t),
profile AS (
    SELECT pos, col, declared_type, count(v) AS n_non_null,
           count(*) FILTER (WHERE regexp_full_match(trim(v), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS n_numeric
    FROM long GROUP BY pos, col, declared_type)
SELECT col AS "column", declared_type, n_non_null, n_numeric,
       CASE WHEN n_numeric = n_non_null AND n_numeric > 0 THEN 'numeric' ELSE 'categorical' END AS kind
FROM profile ORDER BY pos
"""
