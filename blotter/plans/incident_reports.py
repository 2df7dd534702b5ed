"""Reports over the unjoined crimes and arrests: counts by category, place and time.

All are one distributed aggregation over the fact rows (with map-side partial
aggregation), followed by work on the small aggregated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import WEEKDAY_ORDER, month_name_of_number, weekday_name, year_month_key
from blotter.functions.labels import decode_charge_type, thousands_label
from blotter.operators.quality import distinct_arrest_records
from blotter.operators.ranking import ordinal_sort, sort_desc, top_k
from blotter.operators.scaling import minmax_scale, share_pct
from blotter.plans.prepared import PREPARED_SQL, arrests, crimes
from blotter.sources.tables import read_table


def _count_by(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def incidents_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crimes per crime type (exact string), most first."""
    return sort_desc(_count_by(crimes(spark, base_dir), "primary_type"), "count", "primary_type")


def incidents_by_community_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crimes per community area (0 is an ordinary value), most first."""
    return sort_desc(_count_by(crimes(spark, base_dir), "community_area"), "count", "community_area")


def incidents_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crimes per police district, most first."""
    return sort_desc(_count_by(crimes(spark, base_dir), "district"), "count", "district")


def incidents_by_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crimes per observed calendar month, dated the first of the month, in time order."""
    dated = crimes(spark, base_dir).filter(F.col("date").isNotNull())
    out = dated.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("incident_count"))
    return out.withColumn("date", F.make_date("year", "month", F.lit(1))).orderBy("date")


def incidents_by_year_month_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crimes per year, month and day of the week (1 = Sunday .. 7 = Saturday)."""
    dated = crimes(spark, base_dir).filter(F.col("date").isNotNull())
    out = dated.groupBy(F.year("date").alias("year"), F.month("date").alias("month"),
                        F.dayofweek("date").alias("day")).agg(F.count(F.lit(1)).alias("incident_count"))
    return out.orderBy("year", "month", "day")


def incidents_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crimes per weekday name, Monday to Sunday, then 'Unknown' for a missing date."""
    out = _count_by(crimes(spark, base_dir).select(weekday_name("date").alias("day_name")), "day_name")
    return ordinal_sort(out, "day_name", WEEKDAY_ORDER)


def incidents_by_month_of_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crimes per month number pooled over all years, with month names."""
    dated = crimes(spark, base_dir).filter(F.col("date").isNotNull())
    out = _count_by(dated.select(F.month("date").alias("month")), "month")
    return out.select("month", month_name_of_number("month").alias("month_name"), "count").orderBy("month")


def top_arrest_races(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """The k most frequent recorded races among arrests; ties to the smaller race."""
    return top_k(_count_by(arrests(spark, base_dir), "race"), "count", k, "race")


def top_charge_types(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent charge types among all bookings, NULL included, then labelled.

    No quality filter applies, so a missing type is a group (ranked after every code
    on ties); labels are applied after the cut.
    """
    bookings = distinct_arrest_records(read_table(spark, base_dir, "arrest_records"))
    ranked = top_k(_count_by(bookings, "charge_1_type"), "count", k, "charge_1_type")
    return ranked.select(decode_charge_type("charge_1_type").alias("charge_1_type"), "count")


def arrests_by_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrests per 'yyyy-MM' of the arrest time, in time order."""
    out = _count_by(arrests(spark, base_dir).select(year_month_key("arrest_date").alias("year_month")), "year_month")
    return out.orderBy("year_month")


def log_monthly_arrests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly arrest counts with ln(1 + count), for log-scale trends."""
    return arrests_by_year_month(spark, base_dir).withColumn("log_count", F.log1p("count"))


def count_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crimes per district with a short thousands label (1999 gives '1K')."""
    return incidents_by_district(spark, base_dir).withColumn("count_label", thousands_label("count"))


def district_count_scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crimes per district scaled to [0, 1]; NULL when every district has the same count."""
    return minmax_scale(incidents_by_district(spark, base_dir), "count")


def top_type_share(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Percent share of each of the k most frequent crime types within those k."""
    top = top_k(_count_by(crimes(spark, base_dir), "primary_type"), "count", k, "primary_type")
    return sort_desc(share_pct(top, "count"), "count", "primary_type")


# Reference SQL (DuckDB).
INCIDENTS_BY_TYPE_SQL = PREPARED_SQL + """
SELECT primary_type, count(*) AS count FROM crimes GROUP BY 1 ORDER BY count DESC, primary_type
"""

INCIDENTS_BY_COMMUNITY_AREA_SQL = PREPARED_SQL + """
SELECT community_area, count(*) AS count FROM crimes GROUP BY 1 ORDER BY count DESC, community_area
"""

INCIDENTS_BY_DISTRICT_SQL = PREPARED_SQL + """
SELECT district, count(*) AS count FROM crimes GROUP BY 1 ORDER BY count DESC, district
"""

INCIDENTS_BY_YEAR_MONTH_SQL = PREPARED_SQL + """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS incident_count, make_date(year(date), month(date), 1) AS date
FROM crimes WHERE date IS NOT NULL GROUP BY 1, 2, 4 ORDER BY date
"""

INCIDENTS_BY_YEAR_MONTH_WEEKDAY_SQL = PREPARED_SQL + """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day, count(*) AS incident_count
FROM crimes WHERE date IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

INCIDENTS_BY_WEEKDAY_SQL = PREPARED_SQL + """
SELECT coalesce(dayname(date), 'Unknown') AS day_name, count(*) AS count FROM crimes GROUP BY 1
ORDER BY CASE WHEN day_name = 'Unknown' THEN 8 ELSE isodow(min(date)) END
"""

INCIDENTS_BY_MONTH_OF_YEAR_SQL = PREPARED_SQL + """
SELECT CAST(month(date) AS INTEGER) AS month, strftime(make_date(2000, month(date), 1), '%b') AS month_name,
       count(*) AS count
FROM crimes WHERE date IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""

TOP_ARREST_RACES_SQL = PREPARED_SQL + """
SELECT race, count(*) AS count FROM arrests GROUP BY 1 ORDER BY count DESC, race LIMIT 4
"""

TOP_CHARGE_TYPES_SQL = PREPARED_SQL + """
SELECT CASE WHEN charge_1_type IS NULL THEN 'Uncategorized' WHEN charge_1_type = 'F' THEN 'Felony'
            WHEN charge_1_type = 'M' THEN 'Misdemeanor' ELSE charge_1_type END AS charge_1_type, count
FROM (SELECT charge_1_type, count(*) AS count
      FROM (SELECT DISTINCT ON (cb_no) * FROM arrest_records)
      GROUP BY 1 ORDER BY count DESC, charge_1_type NULLS LAST LIMIT 3)
ORDER BY count DESC
"""

ARRESTS_BY_YEAR_MONTH_SQL = PREPARED_SQL + """
SELECT strftime(arrest_date, '%Y-%m') AS year_month, count(*) AS count FROM arrests GROUP BY 1 ORDER BY 1
"""

LOG_MONTHLY_ARRESTS_SQL = PREPARED_SQL + """
SELECT strftime(arrest_date, '%Y-%m') AS year_month, count(*) AS count, ln(1 + count(*)) AS log_count
FROM arrests GROUP BY 1 ORDER BY 1
"""

COUNT_LABELS_SQL = PREPARED_SQL + """
SELECT district, count(*) AS count,
       CASE WHEN count(*) >= 1000 THEN CAST(count(*) // 1000 AS VARCHAR) || 'K' ELSE CAST(count(*) AS VARCHAR) END
           AS count_label
FROM crimes GROUP BY 1 ORDER BY count DESC, district
"""

DISTRICT_COUNT_SCALED_SQL = PREPARED_SQL + """
SELECT district, count, CASE WHEN max(count) OVER () = min(count) OVER () THEN NULL
       ELSE (count - min(count) OVER ()) / (max(count) OVER () - min(count) OVER ()) END AS scaled
FROM (SELECT district, count(*) AS count FROM crimes GROUP BY 1) ORDER BY count DESC, district
"""

TOP_TYPE_SHARE_SQL = PREPARED_SQL + """
SELECT primary_type, count, round(100.0 * count / sum(count) OVER (), 1) AS pct
FROM (SELECT primary_type, count(*) AS count FROM crimes GROUP BY 1 ORDER BY count DESC, primary_type LIMIT 10)
ORDER BY count DESC, primary_type
"""


def arrest_rate_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crime type, complete current crimes whatever their arrest flag, those with an
    arrest, and the arrest rate; most crimes first."""
    complete = crimes(spark, base_dir, arrests_only=False)
    out = complete.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("crimes"), F.count_if(F.col("arrest")).cast("bigint").alias("arrested"))
    return sort_desc(out.withColumn("arrest_rate", F.col("arrested") / F.col("crimes")), "crimes", "primary_type")


ARREST_RATE_BY_TYPE_SQL = PREPARED_SQL + """
SELECT primary_type, count(*) AS crimes, count(*) FILTER (WHERE arrest) AS arrested,
       count(*) FILTER (WHERE arrest) / count(*) AS arrest_rate
FROM current_crimes
WHERE case_number IS NOT NULL AND primary_type IS NOT NULL AND district IS NOT NULL
  AND community_area IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1 ORDER BY crimes DESC, primary_type
"""
