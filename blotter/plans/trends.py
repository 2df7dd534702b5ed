"""Time-series trends: gap-free monthly calendars, moving means and day classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import is_weekend, month_start, wall_micros, year_month_key
from blotter.operators.quality import crime_quality_filter
from blotter.operators.timeseries import centered_mean, daily_calendar_counts, monthly_counts
from blotter.plans.prepared import PREPARED_SQL, crimes, current_crimes
from blotter.plans.records import crime_record_history
from blotter.session import run_dir
from blotter.sources.tables import read_table
from blotter.sources.versioned import next_version_path


def monthly_resample_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district, every month of its own span labelled by its last day, gaps as 0."""
    return monthly_counts(crimes(spark, base_dir), "date", ["district"]).orderBy("district", "date")


def smoothed_monthly_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crime type, a centred three-month mean on the type's gap-free monthly calendar."""
    counts = monthly_counts(crimes(spark, base_dir), "date", ["primary_type"])
    return centered_mean(counts, "incident_count", "date", ["primary_type"]).orderBy("primary_type", "date")


def weekend_vs_workday(spark: SparkSession, base_dir: str, weekend_days=(6, 7, 1)) -> DataFrame:
    """Crimes on weekend days (Friday to Sunday by default) against workdays.

    Days come from a gap-free calendar between the first and last crime date, so a
    quiet day still counts as a day.
    """
    daily = daily_calendar_counts(crimes(spark, base_dir), "date")
    out = daily.groupBy(is_weekend("day", weekend_days).alias("is_weekend")).agg(
        F.sum("n").cast("bigint").alias("incidents"), F.count(F.lit(1)).alias("days"))
    return out.withColumn("per_day", F.col("incidents") / F.col("days")).orderBy("is_weekend")


def late_arrival_profile(spark: SparkSession, base_dir: str, late_after_days: int = 30) -> DataFrame:
    """Per occurrence month, current records and those last changed over 30 days later."""
    dated = current_crimes(spark, base_dir).filter(F.col("date").isNotNull())
    late = F.col("updated_on") > F.col("date") + F.make_interval(days=F.lit(late_after_days))
    out = dated.groupBy(month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).cast("bigint").alias("n_late"))
    return out.orderBy("month")


# Sketches of this size keep ranks within half a percent.
SKETCH_SIZE = 800


def correction_delay_percentiles(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """How long after a crime its record last changed, as percentiles per month, year and overall.

    Shows how far back reloads must reach. Each month's delays are summarised in a quantile
    sketch and stored (``delay_summaries`` in the lake); longer periods merge the sketches of
    their months, so no delay is read twice. Delays are in days of 24 hours and may be negative.
    """
    delay = (wall_micros("updated_on") - wall_micros("date")) / 86_400_000_000
    months = (current_crimes(spark, base_dir).filter(F.col("date").isNotNull())
              .groupBy(year_month_key("date").alias("period"))
              .agg(F.count(F.lit(1)).alias("n_rows"), F.kll_sketch_agg_double(delay, SKETCH_SIZE).alias("delays")))
    path = next_version_path(spark, f"{(lake_dir or run_dir(spark, 'correction_delays')).rstrip('/')}/delay_summaries")
    months.write.parquet(path)
    stored = spark.read.schema(months.schema).parquet(path)
    periods = F.explode(F.array(F.col("period"), F.substring("period", 1, 4), F.lit("all"))).alias("period")
    merged = stored.select(periods, "n_rows", "delays").groupBy("period").agg(
        F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays"))
    return merged.select("period", "n_rows", *(
        F.kll_sketch_get_quantile_double("delays", F.lit(p / 100)).alias(f"p{p}_days") for p in (50, 90, 99))).orderBy("period")


def monthly_count_restatements(spark: SparkSession, base_dir: str, months: int = 12) -> DataFrame:
    """How each month's crime count grew and changed in the year after it, beside today's count.

    Shows how far recent months are still understated. ``incident_count`` is what a report at the
    start of the day ``as_of`` would have shown, ``months_after`` whole months after the end of
    ``month``; days that lie beyond the latest change of any record are left out.
    """
    number = lambda time: F.year(time) * 12 + F.month(time) - 1
    # The first month that begins at a time or after it.
    begun = lambda time: number(time) + (month_start(time).cast("timestamp_ntz") < F.col(time)).cast("int")
    first_day = lambda month: F.make_date(F.floor(month / 12).cast("int"), F.pmod(month, F.lit(12)) + 1, F.lit(1))
    versions = crime_quality_filter(crime_record_history(spark, base_dir)).filter(F.col("date").isNotNull())
    # A version shows in the reports _from to _to; few such spans remain of any number of records.
    since, until = begun("updated_on") - number("date") - 1, begun("valid_to") - number("date") - 2
    spans = versions.groupBy(number("date").alias("_month"), F.greatest(F.lit(0), F.least(since, F.lit(months + 1))).alias("_from"),
                             F.greatest(F.lit(-1), F.least(until, F.lit(months))).alias("_to"), F.col("valid_to").isNull().alias("_latest")
                             ).agg(F.count(F.lit(1)).alias("_n"))
    shown = F.when(F.col("months_after").between(F.col("_from"), F.col("_to")), F.col("_n"))
    latest = read_table(spark, base_dir, "crime_reports").agg(F.max("updated_on")).scalar()
    return (spans.withColumn("months_after", F.explode(F.sequence(F.lit(0), F.lit(months)))).groupBy("_month", "months_after")
            .agg(F.coalesce(F.sum(shown), F.lit(0)).alias("incident_count"), F.coalesce(F.sum(F.when(F.col("_latest"), F.col("_n"))), F.lit(0)).alias("current_count"))
            .select(first_day(F.col("_month")).alias("month"), "months_after", first_day(F.col("_month") + F.col("months_after") + 1).alias("as_of"),
                    "incident_count", "current_count")
            .filter(F.col("as_of").cast("timestamp_ntz") <= latest).orderBy("month", "months_after"))


# Reference SQL (DuckDB).
MONTHLY_COUNT_RESTATEMENTS_SQL = """
WITH versions AS (SELECT *, lead(updated_on) OVER (PARTITION BY id ORDER BY updated_on) AS valid_to
                  FROM (SELECT DISTINCT ON (id, updated_on) * FROM crime_reports)),
qualifying AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, updated_on, valid_to FROM versions
               WHERE case_number IS NOT NULL AND primary_type IS NOT NULL AND district IS NOT NULL AND community_area IS NOT NULL
                 AND latitude IS NOT NULL AND longitude IS NOT NULL AND arrest IS TRUE AND date IS NOT NULL),
reports AS (SELECT month, CAST(k AS INTEGER) AS months_after, CAST(month + to_months(CAST(k + 1 AS INTEGER)) AS DATE) AS as_of
            FROM (SELECT DISTINCT month FROM qualifying), range(13) AS r(k))
SELECT month, months_after, as_of, count(*) FILTER (WHERE updated_on <= as_of AND (valid_to IS NULL OR valid_to > as_of)) AS incident_count,
       count(*) FILTER (WHERE valid_to IS NULL) AS current_count
FROM reports JOIN qualifying USING (month) WHERE as_of <= (SELECT max(updated_on) FROM crime_reports) GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

MONTHLY_RESAMPLE_BY_DISTRICT_SQL = PREPARED_SQL + """
, counts AS (SELECT district, date_trunc('month', date) AS m, count(*) AS n FROM crimes
             WHERE date IS NOT NULL GROUP BY 1, 2),
span AS (SELECT district, min(m) AS lo, max(m) AS hi FROM counts GROUP BY 1),
grid AS (SELECT district, unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM span)
SELECT g.district, CAST(last_day(g.m) AS DATE) AS date, CAST(coalesce(c.n, 0) AS BIGINT) AS incident_count
FROM grid g LEFT JOIN counts c ON g.district = c.district AND g.m = c.m ORDER BY 1, 2
"""

SMOOTHED_MONTHLY_BY_TYPE_SQL = PREPARED_SQL + """
, counts AS (SELECT primary_type, date_trunc('month', date) AS m, count(*) AS n FROM crimes
             WHERE date IS NOT NULL GROUP BY 1, 2),
span AS (SELECT primary_type, min(m) AS lo, max(m) AS hi FROM counts GROUP BY 1),
grid AS (SELECT primary_type, unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM span),
filled AS (SELECT g.primary_type, g.m, CAST(coalesce(c.n, 0) AS BIGINT) AS incident_count
           FROM grid g LEFT JOIN counts c ON g.primary_type = c.primary_type AND g.m = c.m)
SELECT primary_type, CAST(last_day(m) AS DATE) AS date, incident_count,
       CASE WHEN count(*) OVER w = 3 THEN avg(incident_count) OVER w END AS smoothed
FROM filled
WINDOW w AS (PARTITION BY primary_type ORDER BY m ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
ORDER BY 1, 2
"""

WEEKEND_VS_WORKDAY_SQL = PREPARED_SQL + """
, daily AS (SELECT CAST(date AS DATE) AS d, count(*) AS n FROM crimes WHERE date IS NOT NULL GROUP BY 1),
grid AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily)
SELECT dayofweek(g.d) IN (5, 6, 0) AS is_weekend, CAST(sum(coalesce(n, 0)) AS BIGINT) AS incidents,
       count(*) AS days, sum(coalesce(n, 0)) / count(*) AS per_day
FROM grid g LEFT JOIN daily USING (d) GROUP BY 1 ORDER BY 1
"""

LATE_ARRIVAL_PROFILE_SQL = PREPARED_SQL + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE updated_on > date + INTERVAL 30 DAY) AS n_late
FROM current_crimes WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def district_year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crimes per district and occurrence year beside the district's previous year.

    ``prev_count`` is NULL for a district's first year and 0 for a skipped year
    (the calendar is gap-free per district); ``change_pct`` is the percent change,
    NULL when the previous year had none. The lag window runs over one row per
    district and year.
    """
    dated = crimes(spark, base_dir).filter(F.col("date").isNotNull())
    counts = dated.groupBy("district", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("count"))
    span = counts.groupBy("district").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    grid = span.select("district", F.explode(F.sequence("lo", "hi")).alias("year"))
    filled = (grid.join(counts, ["district", "year"], "left")
              .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint")))
    prev = F.lag("count").over(Window.partitionBy("district").orderBy("year"))
    change = F.round(F.try_divide(100.0 * (F.col("count") - F.col("prev_count")), F.col("prev_count")), 2)
    return (filled.withColumn("prev_count", prev).withColumn("change_pct", change)
            .orderBy("district", "year"))


DISTRICT_YEAR_OVER_YEAR_SQL = PREPARED_SQL + """
, counts AS (SELECT district, CAST(year(date) AS INTEGER) AS year, count(*) AS n FROM crimes
             WHERE date IS NOT NULL GROUP BY 1, 2),
span AS (SELECT district, min(year) AS lo, max(year) AS hi FROM counts GROUP BY 1),
grid AS (SELECT district, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS year FROM span),
filled AS (SELECT g.district, g.year, CAST(coalesce(c.n, 0) AS BIGINT) AS count
           FROM grid g LEFT JOIN counts c USING (district, year))
SELECT district, year, count, lag(count) OVER w AS prev_count,
       CASE WHEN lag(count) OVER w > 0 THEN round(100.0 * (count - lag(count) OVER w) / lag(count) OVER w, 2) END
           AS change_pct
FROM filled WINDOW w AS (PARTITION BY district ORDER BY year) ORDER BY district, year
"""
