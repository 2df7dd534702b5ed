"""Gap-filled monthly series and centred means against pandas on generated inputs."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.operators.scaling import minmax_scale
from blotter.operators.timeseries import centered_mean, monthly_counts

times = st.lists(st.datetimes(min_value=dt.datetime(2019, 1, 1), max_value=dt.datetime(2021, 12, 31)),
                 min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times)
def test_monthly_series_matches_pandas(spark, stamps):
    df = spark.createDataFrame([(t,) for t in stamps], "date timestamp_ntz")
    got = centered_mean(monthly_counts(df, "date"), "incident_count", "date").orderBy("date").collect()
    series = pd.Series(1, index=pd.DatetimeIndex(stamps)).resample("ME").sum()
    smoothed = series.rolling(window=3, center=True).mean()
    assert [r["date"] for r in got] == [d.date() for d in series.index]
    assert [r["incident_count"] for r in got] == series.tolist()
    for r, s in zip(got, smoothed.tolist()):
        assert (r["smoothed"] is None and pd.isna(s)) or abs(r["smoothed"] - s) < 1e-9


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=12))
def test_minmax_scale_matches_pandas(spark, counts):
    df = spark.createDataFrame(list(enumerate(counts)), "k int, n long")
    got = [r["scaled"] for r in minmax_scale(df, "n").orderBy("k").collect()]
    s = pd.Series(counts, dtype=float)
    span = s.max() - s.min()
    expected = [None] * len(counts) if span == 0 else ((s - s.min()) / span).tolist()
    assert all((a is None and b is None) or abs(a - b) < 1e-12 for a, b in zip(got, expected))
