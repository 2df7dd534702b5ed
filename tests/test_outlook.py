"""Near repeats, weekly alerts and forecasts on small hand-written lakes. All crimes are made up for the tests."""

import datetime as dt
import math
import random

from blotter.operators.near_repeats import near_repeats
from blotter.plans import outlook, spatial_reports
from tests.conftest import assert_same_rows, duckdb_frame, spark_frame
from tests.lake import T, crime, make_lake

METRE = 1 / 111_195.08


def plain_near_repeats(rows, metres=200, days=14):
    """Every crime against every other one."""
    def apart(a, b):
        (la, lo), (lb, lp) = (map(math.radians, (r[9], r[10])) for r in (a, b))
        h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
        return 2 * 6_371_008.8 * math.asin(min(1, math.sqrt(h)))

    counts = {}
    for a in rows:
        repeat = any(a[3] == b[3] and a[1] != b[1] and dt.timedelta(0) < a[2] - b[2] <= dt.timedelta(days=days) and apart(a, b) <= metres for b in rows)
        n, m = counts.get(a[3], (0, 0))
        counts[a[3]] = (n + 1, m + repeat)
    return [(kind, n, m, m / n) for kind, (n, m) in sorted(counts.items())]


def test_near_repeats_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for k in range(1500):
        # Crowded corners of the city, one by the pole and one across the date line.
        latitude, longitude = rng.choice([(41.8, -87.7), (41.8, -87.7), (89.9999, 20.0), (-17.0, 180.0)])
        east = rng.choice([0, 0, rng.uniform(-600, 600)]) * METRE / math.cos(math.radians(latitude))
        longitude = (longitude + east + 180) % 360 - 180
        rows.append(crime(k, f"C{rng.randrange(700)}", T(2024, 3, 1) + dt.timedelta(hours=rng.randrange(0, 2400, 12)), rng.choice(["THEFT", "theft"]),
                          latitude=latitude + rng.choice([0, rng.uniform(-600, 600)]) * METRE, longitude=longitude, arrest=False))
    found = spatial_reports.near_repeat_crimes(spark, make_lake(spark, crime_reports=rows)).collect()
    assert [tuple(r) for r in found] == plain_near_repeats(rows)


def test_near_repeat_limits(spark):
    start = T(2024, 3, 1, 2, 30)
    later = start + dt.timedelta(days=14)
    rows = [crime(1, "A", start, "AT LIMIT"), crime(2, "B", later, "AT LIMIT"),
            crime(3, "A", start, "TOO LATE"), crime(4, "B", later + dt.timedelta(microseconds=1), "TOO LATE"),
            crime(5, "A", start, "SAME CASE"), crime(6, "A", later, "SAME CASE"),
            crime(7, "A", start, "SAME TIME"), crime(8, "B", start, "SAME TIME"),
            crime(9, "A", start, "NEAR"), crime(10, "B", later, "NEAR", latitude=41.8 + 199.9 * METRE),
            crime(11, "A", start, "FAR"), crime(12, "B", later, "FAR", latitude=41.8 + 200.1 * METRE),
            crime(13, "A", start, "NOWHERE", latitude=float("nan")), crime(14, "B", start, None), crime(15, None, start, "FAR")]
    found = spatial_reports.near_repeat_crimes(spark, make_lake(spark, crime_reports=rows)).collect()
    assert {r.primary_type: (r.n_crimes, r.n_near_repeats) for r in found} == {
        "AT LIMIT": (2, 1), "TOO LATE": (2, 0), "SAME CASE": (2, 0), "SAME TIME": (2, 0), "NEAR": (2, 1), "FAR": (2, 0)}


def test_near_repeats_shuffle_events_once_more_to_look_around(spark):
    events = spark.createDataFrame([("THEFT", "A", T(2024, 3, 1), 41.8, -87.7), ("THEFT", "B", T(2024, 3, 2), 41.8, -87.7)],
                                   "kind string, case string, at timestamp_ntz, latitude double, longitude double")
    found = near_repeats(events, "kind", "case", "at")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Broadcast" not in plan
    assert [r.case for r in found.collect()] == ["B"]


def weeks(counts, district=1, start=T(2024, 1, 3), first_id=0):
    """So many crimes in each week, on Wednesdays."""
    days = [start + dt.timedelta(weeks=k) for k, n in enumerate(counts) for _ in range(n)]
    return [crime(first_id + k, f"C{k}", day, district=district, arrest=False) for k, day in enumerate(days)]


def alerts(spark, rows):
    return [tuple(r) for r in outlook.weekly_spike_alerts(spark, make_lake(spark, crime_reports=rows)).collect()]


def test_weekly_alerts_at_and_around_the_limit(spark):
    # Mean 4 and deviation 2 of the twelve weeks before: the limit is 10.
    before = [2, 6] * 6
    assert alerts(spark, weeks([*before, 11])) == [(1, dt.date(2024, 3, 25), 11, 4.0)]
    assert alerts(spark, weeks([*before, 9])) == []
    assert alerts(spark, weeks([*before[1:], 11])) == []  # only eleven weeks before
    assert alerts(spark, weeks([1, *[0] * 11, 4])) == []  # fewer than five crimes
    assert alerts(spark, weeks([1, *[0] * 11, 5])) == [(1, dt.date(2024, 3, 25), 5, 1 / 12)]


def test_later_crimes_change_no_alert(spark):
    rows = weeks([2, 6] * 6 + [11])
    later = weeks([30], district=2, start=T(2024, 6, 5), first_id=500) + weeks([40], start=T(2024, 5, 1), first_id=600)
    found = alerts(spark, rows + later)
    assert found[0] == alerts(spark, rows)[0] and found[1][:3] == (1, dt.date(2024, 4, 29), 40) and len(found) == 2


def test_weekly_alerts_match_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same_rows(spark_frame(outlook.weekly_spike_alerts(spark, base)), duckdb_frame(base, outlook.WEEKLY_SPIKE_ALERTS_SQL), ordered=True)


def months(counts, district, first_id):
    days = [T(2021 + k // 12, k % 12 + 1, 9) for k, n in enumerate(counts) for _ in range(n)]
    return [crime(first_id + k, f"C{k}", day, district=district) for k, day in enumerate(days)]


def forecast(spark, rows):
    return outlook.district_crime_forecast(spark, make_lake(spark, crime_reports=rows)).collect()


def test_forecast_calendar_and_backtest(spark):
    rng = random.Random(6)
    history = [rng.randrange(4, 9) for _ in range(40)]
    rows = months(history, 1, 0) + months([0] * 39 + [1], 2, 1000)
    found = forecast(spark, rows)
    assert [(r.district, r.month) for r in found] == [(d, dt.date(2023 + (3 + k) // 12, (3 + k) % 12 + 1, 1)) for d in (1, 2) for k in range(24)]
    assert [r.actual for r in found if r.district == 1] == [*history[27:39], *[None] * 12]
    assert [r.actual for r in found if r.district == 2] == [*[0] * 12, *[None] * 12]
    assert all(r.forecast >= 0 and math.isfinite(r.forecast) for r in found)
    # Other counts in the backtest year leave its forecasts as they are.
    changed = forecast(spark, months([*history[:27], *[3 * n for n in history[27:39]], 1], 1, 0) + months([0] * 39 + [1], 2, 1000))
    assert [r.forecast for r in changed if r.actual is not None] == [r.forecast for r in found if r.actual is not None]
    assert [r.forecast for r in changed] != [r.forecast for r in found]


def test_forecast_beats_last_year(spark, sf001):
    found = [r for r in outlook.district_crime_forecast(spark, sf001).collect()]
    actual = {(r.district, r.month): r.actual for r in found}
    counts = duckdb_frame(sf001, outlook.PREPARED_SQL + """
        SELECT district, CAST(date_trunc('month', date) + INTERVAL 1 YEAR AS DATE) AS month, count(*) AS n FROM crimes GROUP BY 1, 2""")
    repeated = {(int(d), m.date()): n for d, m, n in counts.dropna().itertuples(index=False)}
    tested = [r for r in found if r.actual is not None]
    ours = sum((r.forecast - r.actual) ** 2 for r in tested)
    assert tested and ours <= sum((repeated.get(key, 0) - n) ** 2 for key, n in actual.items() if n is not None)


def test_forecast_follows_a_yearly_pattern(spark):
    """Where every year repeats the last one exactly, the forecast repeats it too."""
    year = [2, 4, 8, 12, 16, 20, 24, 20, 12, 8, 4, 2]
    found = forecast(spark, months(year * 4 + [1], 1, 0))
    assert all(abs(r.forecast - n) < 0.01 for r, n in zip(found, year * 2))


def test_short_history(spark):
    assert forecast(spark, []) == []
    found = forecast(spark, months([0, 3], 1, 0))
    assert len(found) == 24 and all(r.forecast == 0 for r in found)
