"""Crime beside socioeconomic indicators: per-area counts, correlations, district profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.ranking import competition_rank
from blotter.operators.regression import add_fitted
from blotter.plans.prepared import PREPARED_SQL, arrest_side, crime_side, crimes, indicators
from blotter.schemas import INDICATOR_COLUMNS, INDICATOR_MEASURES
from blotter.sources.tables import stored


def area_crime_vs_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each keyed area's indicators with its crime count (0 when none) and rank.

    Not a rate: the indicator table carries no population. Crimes in areas without
    an indicator row are not counted. The rank window runs over one row per area.
    """
    counts = crimes(spark, base_dir).groupBy("community_area").agg(F.count(F.lit(1)).alias("incident_count"))
    areas = indicators(spark, base_dir).filter(F.col("community_area").isNotNull())
    out = (areas.join(counts, "community_area", "left")
           .withColumn("incident_count", F.coalesce("incident_count", F.lit(0)).cast("bigint")))
    return (out.withColumn("incident_rank", competition_rank("incident_count"))
            .select(*INDICATOR_COLUMNS, "incident_count", "incident_rank")
            .orderBy("incident_rank", "community_area"))


def indicator_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample Pearson correlation of area crime counts with each of the seven indicators.

    NULL when fewer than two areas have the indicator or either side is constant.
    """
    areas = area_crime_vs_indicators(spark, base_dir).select(
        "incident_count", *[F.col(m).cast("double").alias(m) for m in INDICATOR_MEASURES])
    long = areas.unpivot(["incident_count"], INDICATOR_MEASURES, "indicator", "value")
    x = F.col("value")
    y = F.when(x.isNotNull(), F.col("incident_count").cast("double"))
    out = long.groupBy("indicator").agg(
        F.count(x).alias("n_pairs"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("pearson_r"))
    order = F.array_position(F.array(*[F.lit(m) for m in INDICATOR_MEASURES]), F.col("indicator"))
    # Rounding can push |r| a hair above 1; clip, keeping NULL (greatest/least skip NULLs).
    r = F.col("pearson_r")
    clipped = F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    return out.orderBy(order).select("indicator", "n_pairs", clipped.alias("pearson_r"))


def crime_beyond_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas by how many more crimes they have than their seven indicators together suggest.

    Expected counts are a linear fit over all areas with every indicator; other areas have none.
    """
    areas = stored(area_crime_vs_indicators(spark, base_dir), "area_crime")
    return (add_fitted(areas, "incident_count", INDICATOR_MEASURES, "expected_count")
            .withColumn("excess", F.col("incident_count") - F.col("expected_count"))
            .select("community_area", "community_area_name", "incident_count", "expected_count", "excess")
            .orderBy(F.desc_nulls_last("excess"), "community_area"))


def district_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One risk row per district: crimes, case splits and case-weighted hardship and income.

    Crimes are read, versioned and aggregated once, per (case number, district,
    area). That aggregate gives the crime counts directly and, joined to the
    arrests aggregated per (case number, charge type), the pair counts; the
    indicators join once per area.
    """
    crime_agg = (crime_side(spark, base_dir, "district", "community_area")
                 .groupBy("case_number", "district", "community_area").agg(F.count(F.lit(1)).alias("_nc")))
    arrest_agg = (arrest_side(spark, base_dir, "charge_1_type")
                  .groupBy("case_number", "charge_1_type").agg(F.count_distinct("cb_no").alias("_na")))
    pairs = (crime_agg.join(arrest_agg, "case_number", "inner")
             .groupBy("district", "community_area", "charge_1_type")
             .agg(F.sum(F.col("_nc") * F.col("_na")).cast("bigint").alias("pairs")))
    dim = (indicators(spark, base_dir).filter(F.col("community_area").isNotNull())
           .select("community_area", "hardship_index", "per_capita_income_"))
    w = F.col("pairs")
    hardship = F.col("hardship_index").cast("double")
    income = F.col("per_capita_income_").cast("float").cast("double")
    case_side = pairs.join(dim, "community_area", "left").groupBy("district").agg(
        F.sum(w).cast("bigint").alias("total_cases"),
        F.coalesce(F.sum(F.when(F.col("charge_1_type") == "F", w)), F.lit(0)).cast("bigint").alias("felony_cases"),
        F.coalesce(F.sum(F.when(F.col("charge_1_type") == "M", w)), F.lit(0)).cast("bigint")
        .alias("misdemeanor_cases"),
        F.try_divide(F.sum(hardship * w), F.sum(F.when(hardship.isNotNull(), w)).cast("double"))
        .alias("avg_hardship_index"),
        F.try_divide(F.sum(income * w), F.sum(F.when(income.isNotNull(), w)).cast("double"))
        .alias("avg_per_capita_income_"))
    incidents = crime_agg.groupBy("district").agg(F.sum("_nc").cast("bigint").alias("incidents"))
    out = incidents.join(case_side, "district", "full")
    return (out.select("district", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
                       F.coalesce("total_cases", F.lit(0)).cast("bigint").alias("total_cases"),
                       F.coalesce("felony_cases", F.lit(0)).cast("bigint").alias("felony_cases"),
                       F.coalesce("misdemeanor_cases", F.lit(0)).cast("bigint").alias("misdemeanor_cases"),
                       "avg_hardship_index", "avg_per_capita_income_")
            .orderBy(F.col("total_cases").desc(), F.col("district").asc_nulls_last()))


# Reference SQL (DuckDB).
AREA_CRIME_VS_INDICATORS_SQL = PREPARED_SQL + """
, counts AS (SELECT community_area, count(*) AS n FROM crimes GROUP BY 1)
SELECT i.*, CAST(coalesce(c.n, 0) AS BIGINT) AS incident_count,
       CAST(rank() OVER (ORDER BY coalesce(c.n, 0) DESC) AS INTEGER) AS incident_rank
FROM indicators i LEFT JOIN counts c USING (community_area)
WHERE i.community_area IS NOT NULL ORDER BY incident_rank, community_area
"""

INDICATOR_CORRELATION_SQL = PREPARED_SQL + """
, counts AS (SELECT community_area, count(*) AS n FROM crimes GROUP BY 1),
areas AS (SELECT i.*, CAST(coalesce(c.n, 0) AS DOUBLE) AS y FROM indicators i LEFT JOIN counts c USING (community_area)
          WHERE i.community_area IS NOT NULL),
long AS (
    SELECT 1 AS pos, 'percent_of_housing_crowded' AS indicator, percent_of_housing_crowded AS x, y FROM areas
    UNION ALL SELECT 2, 'percent_households_below_poverty', percent_households_below_poverty, y FROM areas
    UNION ALL SELECT 3, 'percent_aged_16_unemployed', percent_aged_16_unemployed, y FROM areas
    UNION ALL SELECT 4, 'percent_aged_25_without_high_school_diploma',
                 percent_aged_25_without_high_school_diploma, y FROM areas
    UNION ALL SELECT 5, 'percent_aged_under_18_or_over_64', percent_aged_under_18_or_over_64, y FROM areas
    UNION ALL SELECT 6, 'per_capita_income_', CAST(per_capita_income_ AS DOUBLE), y FROM areas
    UNION ALL SELECT 7, 'hardship_index', CAST(hardship_index AS DOUBLE), y FROM areas)
SELECT indicator, count(*) AS n_pairs,
       CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL ELSE corr(x, y) END AS pearson_r
FROM long WHERE x IS NOT NULL GROUP BY pos, indicator ORDER BY pos
"""

DISTRICT_PROFILE_SQL = PREPARED_SQL + """
, inc AS (SELECT district, count(*) AS incidents FROM crimes GROUP BY 1),
cs AS (SELECT district, count(*) AS total_cases,
              count(*) FILTER (WHERE charge_1_type = 'F') AS felony_cases,
              count(*) FILTER (WHERE charge_1_type = 'M') AS misdemeanor_cases,
              avg(CAST(hardship_index AS DOUBLE)) AS avg_hardship_index,
              avg(CAST(CAST(per_capita_income_ AS FLOAT) AS DOUBLE)) AS avg_per_capita_income_
       FROM enriched GROUP BY 1)
SELECT district, CAST(coalesce(incidents, 0) AS BIGINT) AS incidents,
       CAST(coalesce(total_cases, 0) AS BIGINT) AS total_cases,
       CAST(coalesce(felony_cases, 0) AS BIGINT) AS felony_cases,
       CAST(coalesce(misdemeanor_cases, 0) AS BIGINT) AS misdemeanor_cases,
       avg_hardship_index, avg_per_capita_income_
FROM inc FULL OUTER JOIN cs USING (district) ORDER BY total_cases DESC, district
"""


def hardship_band_crime_counts(spark: SparkSession, base_dir: str, bands: int = 4) -> DataFrame:
    """Crimes per hardship band: keyed areas with a hardship index split into ``bands``
    equal-count bands (1 = least hardship, ties by area), with crimes per area in each.

    The banding window runs over one row per community area.
    """
    areas = (area_crime_vs_indicators(spark, base_dir).filter(F.col("hardship_index").isNotNull())
             .withColumn("band", F.ntile(bands).over(Window.orderBy("hardship_index", "community_area"))))
    out = areas.groupBy("band").agg(
        F.count(F.lit(1)).alias("n_areas"), F.min("hardship_index").alias("min_hardship_index"),
        F.max("hardship_index").alias("max_hardship_index"), F.sum("incident_count").cast("bigint").alias("incidents"))
    return out.withColumn("incidents_per_area", F.col("incidents") / F.col("n_areas")).orderBy("band")


HARDSHIP_BAND_CRIME_COUNTS_SQL = PREPARED_SQL + """
, counts AS (SELECT community_area, count(*) AS n FROM crimes GROUP BY 1),
areas AS (SELECT i.community_area, i.hardship_index, coalesce(c.n, 0) AS n
          FROM indicators i LEFT JOIN counts c USING (community_area)
          WHERE i.community_area IS NOT NULL AND i.hardship_index IS NOT NULL),
banded AS (SELECT *, CAST(ntile(4) OVER (ORDER BY hardship_index, community_area) AS INTEGER) AS band FROM areas)
SELECT band, count(*) AS n_areas, min(hardship_index) AS min_hardship_index, max(hardship_index) AS max_hardship_index,
       CAST(sum(n) AS BIGINT) AS incidents, sum(n) / count(*) AS incidents_per_area
FROM banded GROUP BY band ORDER BY band
"""
