"""The prepared tables every report builds on.

* current crimes -- the latest version of each crime record
* crimes         -- current crimes passing the quality test
* arrests        -- distinct bookings with parsed times and complete fields
* indicators     -- socioeconomic indicators with integer area keys
* cases          -- crimes joined to arrests on case number (one row per pair)
* enriched       -- cases with the indicators of their community area
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.parsing import parse_whole_number
from blotter.operators.joins import attach_indicators, crime_arrest_pairs
from blotter.operators.quality import (arrest_quality_filter, arrest_rules, crime_quality_filter, parse_arrest_times,
                                       passes)
from blotter.operators.versions import latest_version
from blotter.schemas import CRIME_COLUMNS, CRIME_REPORTS, INDICATOR_COLUMNS
from blotter.sources.parted import read_parts
from blotter.sources.tables import read_table


def parse_indicators(area_indicators: DataFrame) -> DataFrame:
    """Integer area keys and hardship index parsed through a number; other columns as stored."""
    return (area_indicators
            .withColumn("community_area", parse_whole_number("ca"))
            .withColumn("hardship_index", parse_whole_number("hardship_index"))
            .select(*INDICATOR_COLUMNS))


def current_crimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest version (greatest ``updated_on``) of every crime record.

    Where the folder has a maintained ``current_crimes`` table, that is read. Otherwise the
    versions are told apart anew, which shuffles all deliveries.
    """
    maintained = read_parts(spark, f"{base_dir.rstrip('/')}/current_crimes", CRIME_REPORTS)
    if maintained is not None:
        return maintained.select(*CRIME_COLUMNS)
    return latest_version(read_table(spark, base_dir, "crime_reports")).select(*CRIME_COLUMNS)


def crimes(spark: SparkSession, base_dir: str, arrests_only: bool = True) -> DataFrame:
    """Current crimes that are complete and, by default, ended in an arrest."""
    return crime_quality_filter(current_crimes(spark, base_dir), arrests_only)


def arrests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct bookings with parsed arrest times and every analysed field present."""
    return arrest_quality_filter(read_table(spark, base_dir, "arrest_records"))


def indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """The indicator table with integer ``community_area`` and ``hardship_index``."""
    return parse_indicators(read_table(spark, base_dir, "area_indicators"))


def cases(spark: SparkSession, base_dir: str, arrests_only: bool = True) -> DataFrame:
    """One row per pair of a crime and an arrest with the same case number."""
    crime_cols = ["case_number", "id"] + [c for c in CRIME_COLUMNS if c not in ("id", "case_number", "updated_on")]
    return crime_arrest_pairs(crimes(spark, base_dir, arrests_only).select(*crime_cols), arrests(spark, base_dir))


def enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases with the indicators of their community area attached (left join)."""
    return attach_indicators(cases(spark, base_dir), indicators(spark, base_dir))


def crime_side(spark: SparkSession, base_dir: str, *columns: str, arrests_only: bool = True) -> DataFrame:
    """Crimes reduced to the case number and the given columns, for pair counting."""
    return crimes(spark, base_dir, arrests_only).select("case_number", *columns)


def arrest_side(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Complete arrest rows reduced to case number, booking number and the given columns.

    Repeated deliveries are not removed here: pair counting counts distinct
    booking numbers (``pair_counts(..., right_distinct="cb_no")``).
    """
    rows = parse_arrest_times(read_table(spark, base_dir, "arrest_records")).filter(passes(arrest_rules()))
    return rows.select("case_number", "cb_no", *columns)




# Reference SQL (DuckDB) for the prepared tables, as common table expressions over
# the raw tables. Report SQL appends its own SELECT to this prefix.
PREPARED_SQL = r"""
WITH current_crimes AS (
    SELECT id, case_number, date, primary_type, description, location_description, arrest, district,
           community_area, latitude, longitude, updated_on
    FROM crime_reports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
),
crimes AS (
    SELECT * FROM current_crimes
    WHERE case_number IS NOT NULL AND primary_type IS NOT NULL AND district IS NOT NULL
      AND community_area IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND arrest IS TRUE
),
parsed_arrests AS (
    SELECT cb_no, case_number,
           CASE WHEN regexp_full_match(trim(arrest_date), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(replace(trim(arrest_date), 'T', ' ') AS TIMESTAMP) END AS arrest_date,
           race, charge_1_description, charge_1_type, charge_1_class
    FROM arrest_records
),
arrests AS (
    SELECT DISTINCT ON (cb_no) * FROM parsed_arrests
    WHERE case_number IS NOT NULL AND arrest_date IS NOT NULL AND race IS NOT NULL
      AND charge_1_description IS NOT NULL AND charge_1_type IS NOT NULL AND charge_1_class IS NOT NULL
),
indicator_numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(ca), '[+-]?(\d+\.?\d*|\.\d+)')
                THEN TRY_CAST(trim(ca) AS DECIMAL(38, 9)) END AS ca_num,
           CASE WHEN regexp_full_match(trim(hardship_index), '[+-]?(\d+\.?\d*|\.\d+)')
                THEN TRY_CAST(trim(hardship_index) AS DECIMAL(38, 9)) END AS hardship_num
    FROM area_indicators
),
indicators AS (
    SELECT CASE WHEN ca_num = floor(ca_num) THEN TRY_CAST(ca_num AS INTEGER) END AS community_area,
           community_area_name, percent_of_housing_crowded, percent_households_below_poverty,
           percent_aged_16_unemployed, percent_aged_25_without_high_school_diploma,
           percent_aged_under_18_or_over_64, per_capita_income_,
           CASE WHEN hardship_num = floor(hardship_num) THEN TRY_CAST(hardship_num AS INTEGER) END AS hardship_index
    FROM indicator_numbers
),
cases AS (
    SELECT c.case_number, c.id, c.date, c.primary_type, c.description, c.location_description, c.arrest,
           c.district, c.community_area, c.latitude, c.longitude,
           a.cb_no, a.arrest_date, a.race, a.charge_1_description, a.charge_1_type, a.charge_1_class
    FROM crimes c JOIN arrests a ON c.case_number = a.case_number
),
enriched AS (
    SELECT c.community_area, c.case_number, c.id, c.date, c.primary_type, c.description,
           c.location_description, c.arrest, c.district, c.latitude, c.longitude,
           c.cb_no, c.arrest_date, c.race, c.charge_1_description, c.charge_1_type, c.charge_1_class,
           i.community_area_name, i.percent_of_housing_crowded, i.percent_households_below_poverty,
           i.percent_aged_16_unemployed, i.percent_aged_25_without_high_school_diploma,
           i.percent_aged_under_18_or_over_64, i.per_capita_income_, i.hardship_index
    FROM cases c LEFT JOIN (SELECT * FROM indicators WHERE community_area IS NOT NULL) i
      ON c.community_area = i.community_area
)
"""

CURRENT_CRIMES_SQL = PREPARED_SQL + "SELECT * FROM current_crimes"
CRIMES_SQL = PREPARED_SQL + "SELECT * FROM crimes"
ARRESTS_SQL = PREPARED_SQL + "SELECT * FROM arrests"
INDICATORS_SQL = PREPARED_SQL + "SELECT * FROM indicators"
CASES_SQL = PREPARED_SQL + "SELECT * FROM cases"
ENRICHED_SQL = PREPARED_SQL + "SELECT * FROM enriched"
