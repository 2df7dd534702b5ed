"""District, category and indicator reports over crime-arrest pairs.

Every report here is defined over the pairs of a crime and an arrest that share
a case number (``cases``) or over those pairs with area indicators attached
(``enriched``). Counting pairs never needs the pairs themselves: each side is
aggregated per case number and the attributes a report groups by, the
aggregates are joined, and counts multiply (``pair_counts``). A case number with
hundreds of arrests therefore costs one row per side, not hundreds of pairs, and
no join explodes or skews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import pair_counts
from blotter.operators.ranking import sort_desc, top_k
from blotter.plans.prepared import PREPARED_SQL, arrest_side, crime_side, indicators

ON = "case_number"


def _pairs(spark: SparkSession, base_dir: str, crime_keys: list[str], arrest_keys: list[str],
           arrests_only: bool = True, by_key: bool = False) -> DataFrame:
    return pair_counts(crime_side(spark, base_dir, *crime_keys, arrests_only=arrests_only),
                       arrest_side(spark, base_dir, *arrest_keys), ON, crime_keys, arrest_keys, by_key=by_key,
                       right_distinct="cb_no")


def _sum_if(cond: Column, weight: str = "pairs") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("bigint")


def cases_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Felony ('F'), misdemeanor ('M') and total pairs per district, largest total first.

    Codes are compared exactly, so lower-case or other codes count only in the total.
    """
    pc = _pairs(spark, base_dir, ["district"], ["charge_1_type"])
    out = pc.groupBy("district").agg(
        _sum_if(F.col("charge_1_type") == "F").alias("felony_cases"),
        _sum_if(F.col("charge_1_type") == "M").alias("misdemeanor_cases"),
        F.sum("pairs").cast("bigint").alias("total_cases"))
    return sort_desc(out, "total_cases", "district")


def arrests_by_district(spark: SparkSession, base_dir: str, arrests_only: bool = True) -> DataFrame:
    """Pairs per district split by the crime's arrest flag (NULL counts in neither split).

    With ``arrests_only`` (the ingest default) crimes without an arrest never
    enter, so ``non_arrest_count`` is 0.
    """
    pc = _pairs(spark, base_dir, ["district", "arrest"], [], arrests_only=arrests_only)
    out = pc.groupBy("district").agg(
        F.sum("pairs").cast("bigint").alias("total_crimes"),
        _sum_if(F.col("arrest") == F.lit(True)).alias("arrest_count"),
        _sum_if(F.col("arrest") == F.lit(False)).alias("non_arrest_count"))
    return sort_desc(out, "total_crimes", "district")


def top_case_numbers(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """The k case numbers with the most pairs; ties go to the smaller case number."""
    pc = _pairs(spark, base_dir, [], [], by_key=True).withColumnRenamed("pairs", "crime_incident_counts")
    return top_k(pc, "crime_incident_counts", k, ON)


def _charge_counts_by_district(spark: SparkSession, base_dir: str, code: str, out: str) -> DataFrame:
    crimes = crime_side(spark, base_dir, "district")
    charged = arrest_side(spark, base_dir, "charge_1_type").filter(F.col("charge_1_type") == code)
    pc = pair_counts(crimes, charged.drop("charge_1_type"), ON, ["district"], [], out=out, right_distinct="cb_no")
    return sort_desc(pc, out, "district")


def felony_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Felony pairs per district, most first; districts without felonies are absent."""
    return _charge_counts_by_district(spark, base_dir, "F", "felony_count")


def misdemeanor_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Misdemeanor pairs per district, most first; districts without any are absent."""
    return _charge_counts_by_district(spark, base_dir, "M", "misdemeanor_count")


def _area_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs per (district, community area) with that area's indicators (NULL when none)."""
    weights = _pairs(spark, base_dir, ["district", "community_area"], [])
    dim = indicators(spark, base_dir).filter(F.col("community_area").isNotNull())
    return weights.join(dim, "community_area", "left")


def _weighted_mean(value: Column) -> Column:
    """Mean of ``value`` over enriched rows: each (district, area) group weighs by its pairs."""
    w = F.col("pairs")
    return F.try_divide(F.sum(value * w), F.sum(F.when(value.isNotNull(), w)).cast("double"))


def _district_mean(spark: SparkSession, base_dir: str, value: Column, out: str) -> DataFrame:
    return _area_weights(spark, base_dir).groupBy("district").agg(_weighted_mean(value).alias(out))


def avg_hardship_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean hardship index per district over enriched rows; unmatched rows are skipped."""
    return _district_mean(spark, base_dir, F.col("hardship_index").cast("double"), "avg_hardship_index")


def avg_no_diploma_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean share of adults without a diploma, each value rounded to single precision first."""
    col = "percent_aged_25_without_high_school_diploma"
    return _district_mean(spark, base_dir, F.col(col).cast("float").cast("double"), f"avg_{col}")


def avg_income_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per-capita income, each value converted to single precision first."""
    col = "per_capita_income_"
    return _district_mean(spark, base_dir, F.col(col).cast("float").cast("double"), f"avg_{col}")


def avg_poverty_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean share of households below the poverty line per district over enriched rows."""
    col = "percent_households_below_poverty"
    return _district_mean(spark, base_dir, F.col(col), f"avg_{col}")


def top_hardship_districts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k districts whose enriched rows reach the highest hardship index, NULLs last."""
    out = _area_weights(spark, base_dir).groupBy("district").agg(
        F.max("hardship_index").alias("max_hardship_index"))
    return top_k(out, "max_hardship_index", k, "district")


def _category_counts(spark: SparkSession, base_dir: str, column: str, crime_side_col: bool) -> DataFrame:
    crime_keys, arrest_keys = ([column], []) if crime_side_col else ([], [column])
    return _pairs(spark, base_dir, crime_keys, arrest_keys).withColumnRenamed("pairs", "crime_count")


def top_crime_types(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """The k crime types (exact strings) with the most pairs."""
    return top_k(_category_counts(spark, base_dir, "primary_type", True), "crime_count", k, "primary_type")


def top_crime_locations(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """The k location labels with the most pairs; a missing location is its own group."""
    out = _category_counts(spark, base_dir, "location_description", True)
    return top_k(out, "crime_count", k, "location_description")


def cases_by_race(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs per recorded race (exact string), most first."""
    return sort_desc(_category_counts(spark, base_dir, "race", False), "crime_count", "race")


def cases_by_charge_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs per charge type code (exact code), most first."""
    return sort_desc(_category_counts(spark, base_dir, "charge_1_type", False), "crime_count", "charge_1_type")


def _case_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (case number, crime year) pairs of case numbers with at least one arrest.

    Both sides are made distinct before the semi-join, so map-side partial
    aggregation collapses a case number with many crime or arrest rows.
    """
    crime_years = crime_side(spark, base_dir, "date").select(ON, F.year("date").alias("year")).distinct()
    arrest_cases = arrest_side(spark, base_dir).select(ON).distinct()
    return crime_years.join(arrest_cases, ON, "left_semi")


def unique_cases_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct case numbers among pairs per crime year (NULL year kept), latest first."""
    out = _case_years(spark, base_dir).groupBy("year").agg(F.count(F.lit(1)).alias("unique_cases"))
    return out.orderBy(F.col("year").desc_nulls_last())


def approx_unique_cases_by_year(spark: SparkSession, base_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct case numbers among pairs per crime year, for very large histories.

    Each partition builds a HyperLogLog sketch per year (DataSketches, ``2**lg_config_k``
    buckets) and only the sketches are merged, so the per-year step ships compact
    sketches, not case numbers; the same sketches could be stored and unioned with
    later loads. At ``lg_config_k`` 14 the relative standard error is about 0.8%, so
    a 5% bound holds at about six standard errors.
    """
    sketch = F.hll_sketch_agg(ON, lg_config_k)
    out = _case_years(spark, base_dir).groupBy("year").agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("unique_cases"))
    return out.orderBy(F.col("year").desc_nulls_last())


# Reference SQL (DuckDB): each statement states its report directly over the
# materialised pairs, the plain definition the pair-count plans must equal.
CASES_BY_DISTRICT_SQL = PREPARED_SQL + """
SELECT district,
       CAST(count(*) FILTER (WHERE charge_1_type = 'F') AS BIGINT) AS felony_cases,
       CAST(count(*) FILTER (WHERE charge_1_type = 'M') AS BIGINT) AS misdemeanor_cases,
       CAST(count(*) AS BIGINT) AS total_cases
FROM cases GROUP BY district ORDER BY total_cases DESC, district
"""

ARRESTS_BY_DISTRICT_SQL = PREPARED_SQL + """
SELECT district, CAST(count(*) AS BIGINT) AS total_crimes,
       CAST(count(*) FILTER (WHERE arrest = true) AS BIGINT) AS arrest_count,
       CAST(count(*) FILTER (WHERE arrest = false) AS BIGINT) AS non_arrest_count
FROM cases GROUP BY district ORDER BY total_crimes DESC, district
"""

TOP_CASE_NUMBERS_SQL = PREPARED_SQL + """
SELECT case_number, CAST(count(*) AS BIGINT) AS crime_incident_counts
FROM cases GROUP BY case_number ORDER BY crime_incident_counts DESC, case_number LIMIT 15
"""

FELONY_BY_DISTRICT_SQL = PREPARED_SQL + """
SELECT district, CAST(count(*) AS BIGINT) AS felony_count
FROM cases WHERE charge_1_type = 'F' GROUP BY district ORDER BY felony_count DESC, district
"""

MISDEMEANOR_BY_DISTRICT_SQL = PREPARED_SQL + """
SELECT district, CAST(count(*) AS BIGINT) AS misdemeanor_count
FROM cases WHERE charge_1_type = 'M' GROUP BY district ORDER BY misdemeanor_count DESC, district
"""

AVG_HARDSHIP_BY_DISTRICT_SQL = PREPARED_SQL + """
SELECT district, avg(CAST(hardship_index AS DOUBLE)) AS avg_hardship_index FROM enriched GROUP BY district
"""

AVG_NO_DIPLOMA_BY_DISTRICT_SQL = PREPARED_SQL + """
SELECT district,
       avg(CAST(CAST(percent_aged_25_without_high_school_diploma AS FLOAT) AS DOUBLE))
           AS avg_percent_aged_25_without_high_school_diploma
FROM enriched GROUP BY district
"""

AVG_INCOME_BY_DISTRICT_SQL = PREPARED_SQL + """
SELECT district, avg(CAST(CAST(per_capita_income_ AS FLOAT) AS DOUBLE)) AS avg_per_capita_income_
FROM enriched GROUP BY district
"""

AVG_POVERTY_BY_DISTRICT_SQL = PREPARED_SQL + """
SELECT district, avg(percent_households_below_poverty) AS avg_percent_households_below_poverty
FROM enriched GROUP BY district
"""

TOP_HARDSHIP_DISTRICTS_SQL = PREPARED_SQL + """
SELECT district, max(hardship_index) AS max_hardship_index
FROM enriched GROUP BY district ORDER BY max_hardship_index DESC NULLS LAST, district LIMIT 10
"""

TOP_CRIME_TYPES_SQL = PREPARED_SQL + """
SELECT primary_type, CAST(count(*) AS BIGINT) AS crime_count
FROM cases GROUP BY primary_type ORDER BY crime_count DESC, primary_type LIMIT 15
"""

TOP_CRIME_LOCATIONS_SQL = PREPARED_SQL + """
SELECT location_description, CAST(count(*) AS BIGINT) AS crime_count
FROM cases GROUP BY location_description ORDER BY crime_count DESC, location_description NULLS LAST LIMIT 15
"""

CASES_BY_RACE_SQL = PREPARED_SQL + """
SELECT race, CAST(count(*) AS BIGINT) AS crime_count
FROM enriched GROUP BY race ORDER BY crime_count DESC, race
"""

CASES_BY_CHARGE_TYPE_SQL = PREPARED_SQL + """
SELECT charge_1_type, CAST(count(*) AS BIGINT) AS crime_count
FROM cases GROUP BY charge_1_type ORDER BY crime_count DESC, charge_1_type
"""

UNIQUE_CASES_BY_YEAR_SQL = PREPARED_SQL + """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(count(DISTINCT case_number) AS BIGINT) AS unique_cases
FROM cases GROUP BY 1 ORDER BY year DESC NULLS LAST
"""


def arrest_lag_by_district(spark: SparkSession, base_dir: str, within_days: int = 7) -> DataFrame:
    """Time from crime to arrest per district, over crime-arrest pairs with a crime date.

    ``mean_lag_days`` is the mean of (arrest time - crime time) in days; ``share_within``
    the share of pairs arrested within ``within_days`` days of the crime (0 up to and
    including the limit); ``n_before_crime`` counts pairs whose arrest time precedes the
    crime, a data-quality signal. The measures depend on both sides of a pair, so the
    pairs are joined; AQE splits case numbers with many arrests.
    """
    crimes = crime_side(spark, base_dir, "id", "district", "date").filter(F.col("date").isNotNull())
    bookings = arrest_side(spark, base_dir, "arrest_date").distinct()
    pairs = crimes.join(bookings, ON, "inner")
    lag_days = F.timestamp_diff("SECOND", F.col("date"), F.col("arrest_date")) / 86400.0
    out = pairs.groupBy("district").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(lag_days).alias("mean_lag_days"),
        F.avg(F.when((lag_days >= 0) & (lag_days <= within_days), 1.0).otherwise(0.0)).alias("share_within"),
        F.count_if(lag_days < 0).cast("bigint").alias("n_before_crime"))
    return out.orderBy("district")


ARREST_LAG_BY_DISTRICT_SQL = PREPARED_SQL + """
SELECT district, count(*) AS n_pairs,
       avg(epoch(arrest_date) - epoch(date)) / 86400.0 AS mean_lag_days,
       avg(CASE WHEN epoch(arrest_date) - epoch(date) BETWEEN 0 AND 7 * 86400 THEN 1.0 ELSE 0.0 END) AS share_within,
       count(*) FILTER (WHERE arrest_date < date) AS n_before_crime
FROM cases WHERE date IS NOT NULL GROUP BY district ORDER BY district
"""
