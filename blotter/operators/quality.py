"""Quality tests of the ingest jobs and a one-pass rejection report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import parse_wall_clock
from blotter.schemas import ARREST_ANALYSED, ARREST_COLUMNS, CRIME_REQUIRED


def crime_rules(arrests_only: bool = True) -> dict[str, Column]:
    """Rejection rules of the crime quality test: rule name -> row fails it."""
    rules = {f"{c}_null": F.col(c).isNull() for c in CRIME_REQUIRED}
    if arrests_only:
        rules["arrest_not_true"] = ~F.coalesce(F.col("arrest"), F.lit(False))
    return rules


def arrest_rules() -> dict[str, Column]:
    """Rejection rules of the arrest completeness test (on parsed arrest times)."""
    return {f"{c}_null": F.col(c).isNull() for c in ARREST_ANALYSED}


def passes(rules: dict[str, Column]) -> Column:
    """True when a row fails none of the rules."""
    return ~reduce(lambda a, b: a | b, rules.values())


def crime_quality_filter(current_crimes: DataFrame, arrests_only: bool = True) -> DataFrame:
    """Complete crimes that ended in an arrest (NULL or false arrest drops a row).

    ``date`` may be NULL; odd text, area 0 and far-off positions are kept.
    """
    return current_crimes.filter(passes(crime_rules(arrests_only)))


def parse_arrest_times(arrest_records: DataFrame) -> DataFrame:
    """Arrest records with ``arrest_date`` parsed to a wall-clock timestamp."""
    return arrest_records.withColumn("arrest_date", parse_wall_clock("arrest_date"))


def distinct_arrest_records(arrest_records: DataFrame) -> DataFrame:
    """One row per booking number.

    Repeated deliveries of a booking are identical copies, so removing duplicate
    rows leaves one row per booking; unlike keeping the first row per booking
    number, this is a hash aggregation with map-side partial de-duplication.
    """
    return arrest_records.distinct()


def arrest_quality_filter(arrest_records: DataFrame) -> DataFrame:
    """Distinct bookings with parsed times and every analysed field present.

    The completeness filter runs before the de-duplication: repeats are identical,
    so filtering first is equivalent and shrinks the shuffle.
    """
    parsed = parse_arrest_times(arrest_records).filter(passes(arrest_rules()))
    return distinct_arrest_records(parsed).select(*ARREST_COLUMNS)


def rejection_counts(df: DataFrame, rules: dict[str, Column], dataset: str) -> DataFrame:
    """Rows failing each rule plus the rows passing all, in one aggregation pass.

    Returns ``dataset, rule, n_rows``; a row failing several rules counts under each.
    """
    aggs = [F.count_if(cond).alias(name) for name, cond in rules.items()]
    aggs.append(F.count_if(passes(rules)).alias("kept"))
    names = list(rules) + ["kept"]
    wide = df.agg(*aggs)
    return (wide.unpivot([], names, "rule", "n_rows")
            .select(F.lit(dataset).alias("dataset"), "rule", F.col("n_rows").cast("bigint")))
