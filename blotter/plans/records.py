"""Record-level jobs: current versions, quality filters, windows and pairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.versions import latest_version
from blotter.plans import prepared
from blotter.plans.prepared import PREPARED_SQL
from blotter.schemas import CRIME_COLUMNS
from blotter.sources.tables import read_table

# Default closed window of the recent-crimes load: the start of 2024 to the day the
# extract was cut.
DEFAULT_START = dt.datetime(2024, 1, 1, 0, 0, 0)
DEFAULT_END = dt.datetime(2024, 11, 27, 0, 0, 0)


def crime_record_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of each crime record (one row per id)."""
    return prepared.current_crimes(spark, base_dir)


def crime_quality_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current crimes that are complete and ended in an arrest."""
    return prepared.crimes(spark, base_dir)


def arrest_quality_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings with parsed arrest times and every analysed field present."""
    return prepared.arrests(spark, base_dir)


def date_range_filter(spark: SparkSession, base_dir: str, start: dt.datetime = DEFAULT_START,
                      end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Current crimes with ``start <= date <= end`` (both ends kept, wall-clock times)."""
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    return prepared.current_crimes(spark, base_dir).filter(F.col("date").between(lo, hi))


def crime_arrest_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per crime and arrest with exactly equal case numbers."""
    return prepared.cases(spark, base_dir)


def unmatched_arrests_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrest year, arrests and those whose case number matches no crime.

    Both sides are reduced before the join: crimes to their distinct case numbers,
    arrests to distinct bookings per (case number, year), so a case number with
    many rows on either side is one row in the join.
    """
    crime_cases = prepared.crimes(spark, base_dir).select("case_number").distinct().withColumn("_hit", F.lit(1))
    per_case = (prepared.arrest_side(spark, base_dir, "arrest_date")
                .groupBy("case_number", F.year("arrest_date").alias("year"))
                .agg(F.count_distinct("cb_no").alias("_n")))
    joined = per_case.join(crime_cases, "case_number", "left")
    out = joined.groupBy("year").agg(
        F.sum("_n").cast("bigint").alias("n_arrests"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_unmatched"))
    return out.orderBy("year")


def crime_record_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each crime record, when it was valid and which columns it changed.

    A version holds from its ``updated_on`` up to the next one's (``valid_to``, NULL for the
    latest), so a report can be repeated as of any past day. Copies of a version count once.
    """
    versions = latest_version(read_table(spark, base_dir, "crime_reports"), ["id", "updated_on"])
    by_time = Window.partitionBy("id").orderBy("updated_on")
    compared = [c for c in CRIME_COLUMNS if c not in ("id", "updated_on")]
    # Column by column, as Spark would build a struct of them before the shuffle and send every value twice.
    before = [F.lag(c).over(by_time).alias(f"_before_{c}") for c in compared]
    changed = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before_{c}")), F.lit(c)) for c in compared])
    return (versions.select(*CRIME_COLUMNS, F.row_number().over(by_time).alias("version"),
                            F.lead("updated_on").over(by_time).alias("valid_to"), *before)
            .withColumn("changed_columns", F.when(F.col("version") == 1, F.array().cast("array<string>"))
                        .otherwise(F.array_compact(changed))).drop(*(f"_before_{c}" for c in compared)))


def case_record_at_arrest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each crime record said at the time of an arrest, and from when on it showed an arrest.

    One row per crime-arrest pair. The version valid at the arrest is joined as of that time;
    a record that came later than the arrest has none (NULL values). ``shown_from`` is the time
    of the arrest if that version shows an arrest, otherwise when a later one first did.
    """
    said = ["primary_type", "description", "location_description", "arrest"]
    backwards = Window.partitionBy("id").orderBy(F.desc("updated_on")).rowsBetween(Window.unboundedPreceding, 0)
    versions = crime_record_history(spark, base_dir).select(
        "id", "version", *said, "updated_on", "valid_to", F.min(F.when(F.col("arrest"), F.col("updated_on"))).over(backwards).alias("_next_shown"))
    # The time before the first version is an interval of its own, so that every arrest falls in exactly one.
    unknown = versions.filter("version = 1").select(
        "id", *(F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in ("version", *said, "updated_on")),
        F.col("updated_on").alias("valid_to"), "_next_shown")
    spans = versions.unionByName(unknown).withColumnRenamed("id", "_id").withColumnsRenamed({"arrest": "_arrest"})
    pairs = prepared.cases(spark, base_dir).select("id", "cb_no", "arrest_date")
    at = F.col("arrest_date")
    valid = (F.col("updated_on").isNull() | (F.col("updated_on") <= at)) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return pairs.join(spans, (F.col("id") == F.col("_id")) & valid).select(
        "id", "cb_no", "arrest_date", "version", "primary_type", "description", "location_description", F.col("_arrest").alias("arrest"),
        F.when(F.col("_arrest"), at).otherwise(F.col("_next_shown")).alias("shown_from"))


def category_label_standards(spark: SparkSession, base_dir: str) -> DataFrame:
    """One standard label for all spellings of a crime type, place, race or charge type.

    Spellings that differ only in letter case or white space mean the same; the one with the
    most records is the standard (ties: the first in binary order).
    """
    bookings = read_table(spark, base_dir, "arrest_records").dropDuplicates(["cb_no"])
    crimes = prepared.current_crimes(spark, base_dir)
    fields = [(crimes, ["primary_type", "location_description"]), (bookings, ["race", "charge_1_type"])]
    labels = [df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("label")) for c in names]))
                        .alias("_l")).select("_l.*") for df, names in fields]
    counts = (labels[0].unionByName(labels[1]).filter(F.col("label").isNotNull())
              .groupBy("field", "label").agg(F.count(F.lit(1)).alias("n_rows")))
    meaning = F.regexp_replace(F.lower("label"), r"(?U)\s+", "")
    most_used = Window.partitionBy("field", meaning).orderBy(F.col("n_rows").desc(), F.col("label").asc())
    return counts.select("field", "label", F.first("label").over(most_used).alias("standard_label"), "n_rows")


# Reference SQL (DuckDB).
DATE_RANGE_FILTER_SQL = PREPARED_SQL + """
SELECT * FROM current_crimes WHERE date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-11-27 00:00:00'
"""

CASE_RECORD_AT_ARREST_SQL = PREPARED_SQL + """
, versions AS (SELECT *, row_number() OVER w AS version, lead(updated_on) OVER w AS valid_to
               FROM (SELECT DISTINCT ON (id, updated_on) * FROM crime_reports) WINDOW w AS (PARTITION BY id ORDER BY updated_on))
SELECT c.id, c.cb_no, c.arrest_date, CAST(v.version AS INTEGER) AS version, v.primary_type, v.description, v.location_description, v.arrest,
       CASE WHEN v.arrest THEN c.arrest_date ELSE (SELECT min(l.updated_on) FROM versions l
            WHERE l.id = c.id AND l.arrest AND l.updated_on > c.arrest_date) END AS shown_from
FROM cases c LEFT JOIN versions v ON v.id = c.id AND v.updated_on <= c.arrest_date AND (v.valid_to IS NULL OR c.arrest_date < v.valid_to)
"""

UNMATCHED_ARRESTS_BY_YEAR_SQL = PREPARED_SQL + """
SELECT CAST(year(arrest_date) AS INTEGER) AS year, count(*) AS n_arrests,
       count(*) FILTER (WHERE case_number NOT IN (SELECT case_number FROM crimes)) AS n_unmatched
FROM arrests GROUP BY 1 ORDER BY 1
"""
