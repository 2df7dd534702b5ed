"""A hot case number and a much-repeated record: results stay exact, and the plans
reduce them before the shuffle."""

from pyspark.sql import functions as F

from blotter.plans import case_reports, prepared
from tests.lake import arrest, crime, make_lake


def _hot_lake(spark):
    # Made-up rows for the test: case "HOT" has 300 crimes and 200 bookings, record 1 is delivered 400 times.
    crimes = [crime(i, "HOT", district=1 + i % 3) for i in range(100, 400)]
    crimes += [crime(1, "C1", district=5)] * 400 + [crime(2, "C2", district=6)]
    arrests = [arrest(10_000 + j, "HOT", charge_type="F" if j % 2 else "M") for j in range(200)]
    arrests += [arrest(20_000, "C1")] * 50 + [arrest(20_001, "C2"), arrest(20_002, "C2")]
    return make_lake(spark, crime_reports=crimes, arrest_records=arrests)


def test_hot_keys_give_exact_pair_counts(spark):
    base = _hot_lake(spark)
    got = {r["district"]: (r["felony_cases"], r["misdemeanor_cases"], r["total_cases"])
           for r in case_reports.cases_by_district(spark, base).collect()}
    assert got == {1: (10000, 10000, 20000), 2: (10000, 10000, 20000), 3: (10000, 10000, 20000),
                   5: (0, 1, 1), 6: (0, 2, 2)}
    assert prepared.cases(spark, base).count() == 60003
    assert prepared.current_crimes(spark, base).filter(F.col("id") == 1).count() == 1
    top = case_reports.top_case_numbers(spark, base).first()
    assert (top["case_number"], top["crime_incident_counts"]) == ("HOT", 60000)


def test_hot_keys_are_reduced_before_the_shuffle(spark):
    base = _hot_lake(spark)
    df = case_reports.cases_by_district(spark, base)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    # Partial aggregation and the partial group limit both run below an exchange.
    assert "partial_count" in text and "WindowGroupLimit" in text
