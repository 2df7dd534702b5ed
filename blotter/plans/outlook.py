"""Early warnings and forecasts from the crime counts of each district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.timeseries import weekly_counts
from blotter.plans.prepared import PREPARED_SQL, crimes, current_crimes
from blotter.sources.tables import stored


def weekly_spike_alerts(spark: SparkSession, base_dir: str, weeks: int = 12, least: int = 5, deviations: float = 3) -> DataFrame:
    """Weeks in which a district had far more crimes than in the weeks before.

    An alert needs ``least`` crimes and more than the mean of the ``weeks`` preceding weekly
    counts plus ``deviations`` times their standard deviation. Only earlier weeks are compared,
    so an alert stays as it is when later crimes arrive. Crimes without an arrest count too.
    """
    counts = weekly_counts(current_crimes(spark, base_dir).filter(F.col("district").isNotNull()), "date", ["district"])
    before = Window.partitionBy("district").orderBy("week_start").rowsBetween(-weeks, -1)
    count = F.col("incident_count")
    return (counts.withColumn("baseline", F.avg(count).over(before)).withColumn("_spread", F.stddev_pop(count).over(before))
            .withColumn("_weeks", F.count(count).over(before))
            .filter((F.col("_weeks") == weeks) & (count >= least) & (count > F.col("baseline") + deviations * F.col("_spread")))
            .select("district", "week_start", "incident_count", "baseline").orderBy("district", "week_start"))


# Months of history that a forecast rests on: for the level of a district, and for the shape of the year.
LEVEL_MONTHS = 24
SHAPE_MONTHS = 36


def district_crime_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each district's expected crimes per month for the coming year, and a backtest of the year before.

    The latest month with a crime counts as unfinished; forecasts start with it, the backtest
    twelve months earlier, and each uses only what was counted before its start. A district's
    monthly mean is multiplied by the shape of the year in all districts, then moved towards
    its count a year earlier by the share that would have served best in the year before.
    """
    month = F.year("date") * 12 + F.month("date") - 1
    dated = crimes(spark, base_dir).filter(F.col("date").isNotNull())
    counts = stored(dated.groupBy("district", month.alias("m")).agg(F.count(F.lit(1)).alias("n")), "forecast")
    first, last = counts.agg(F.min("m")).scalar(), counts.agg(F.max("m")).scalar()
    starts = F.explode(F.array(last - 24, last - 12, last)).alias("start")

    def history(months: int) -> DataFrame:
        """Counts of the months before each start, and how many months there are."""
        since = F.greatest(F.col("start") - months, first)
        return counts.select("*", starts).withColumn("since", since).filter("m >= since and m < start").withColumn("months", F.expr("start - since"))

    level = history(LEVEL_MONTHS).groupBy("district", "start").agg((F.sum("n") / F.first("months")).alias("level"))
    by_start = Window.partitionBy("start")
    shape = (history(SHAPE_MONTHS).groupBy("start", "since", "months", F.expr("m % 12").alias("month")).agg(F.sum("n").alias("n"))
             .withColumn("mean", F.sum("n").over(by_start) / F.col("months"))
             .withColumn("years", F.expr("(start + 11 - month) div 12 - (since + 11 - month) div 12"))
             # One ordinary month is added, so that a short history gives a flat year.
             .select("start", "month", ((F.col("n") / F.col("mean") + 1) / (F.col("years") + 1)).alias("shape")))
    year_before = counts.select("district", (F.col("m") + 12).alias("m"), F.col("n").alias("repeated"))
    rows = (counts.select("district").distinct().select("district", starts).withColumn("m", F.explode(F.expr("sequence(start, start + 11)")))
            .withColumn("month", F.expr("m % 12")).join(level, ["district", "start"], "left").join(shape, ["start", "month"], "left")
            .join(counts, ["district", "m"], "left").join(year_before, ["district", "m"], "left")
            .fillna(0, ["level", "n", "repeated"]).fillna(1, ["shape"]).withColumn("model", F.col("level") * F.col("shape")))
    step = F.col("repeated") - F.col("model")
    share = rows.groupBy((F.col("start") + 12).alias("start")).agg(
        F.try_divide(F.sum(step * (F.col("n") - F.col("model"))), F.sum(step * step)).alias("share"))
    share = share.withColumn("share", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce("share", F.lit(0.0)))))
    return rows.join(share, "start").select(
        "district", F.make_date(F.expr("int(m div 12)"), F.expr("int(m % 12 + 1)"), F.lit(1)).alias("month"),
        F.when(F.col("m") < last, F.col("n")).alias("actual"), (F.col("model") + F.col("share") * step).alias("forecast")).orderBy("district", "month")


# Reference SQL (DuckDB).
WEEKLY_SPIKE_ALERTS_SQL = PREPARED_SQL + """
, counts AS (SELECT district, CAST(date_trunc('week', date) AS DATE) AS w, count(*) AS n FROM current_crimes
             WHERE date IS NOT NULL AND district IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT district, CAST(unnest(generate_series(min(w), (SELECT max(w) FROM counts), INTERVAL 7 DAY)) AS DATE) AS w
         FROM counts GROUP BY 1),
filled AS (SELECT district, w, coalesce(n, 0) AS n FROM grid LEFT JOIN counts USING (district, w)),
compared AS (SELECT district, w AS week_start, n AS incident_count, avg(n) OVER b AS baseline, stddev_pop(n) OVER b AS spread,
                    count(*) OVER b AS weeks
             FROM filled WINDOW b AS (PARTITION BY district ORDER BY w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT district, week_start, incident_count, baseline FROM compared
WHERE weeks = 12 AND incident_count >= 5 AND incident_count > baseline + 3 * spread ORDER BY 1, 2
"""
