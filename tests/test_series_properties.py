"""Properties of filling and smoothing, checked on generated series."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from verdant.operators import series as ser
from verdant.operators.observations import min_observations

START = dt.date(2024, 5, 1)
SCHEMA = "lat double, lon double, date date, ndvi double, ndwi double, evi double, savi double"


def _frame(spark, gaps, values):
    days, d = [], 0
    for g in gaps:
        d += g
        days.append(d)
    rows = [(1.0, 2.0, START + dt.timedelta(days=t), v, -0.2, 0.3, 0.1)
            for t, v in zip(days, values)]
    return spark.createDataFrame(rows, SCHEMA)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(10, 25), a=st.floats(-1, 1), b=st.floats(-0.2, 0.2),
       c=st.floats(-0.01, 0.01), gaps=st.lists(st.integers(1, 20), min_size=25, max_size=25))
def test_smoothing_keeps_quadratics_in_position(spark, n, a, b, c, gaps):
    values = [a + b * i + c * i * i for i in range(n)]
    df = min_observations(_frame(spark, gaps[:n], values), keep_key=True)
    rows = ser.smoothed_series(df).orderBy("date").collect()
    assert [r.ndvi_smooth for r in rows] == pytest.approx(values, abs=1e-9)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.floats(-1, 1)), min_size=10, max_size=20),
       gaps=st.lists(st.integers(1, 15), min_size=20, max_size=20))
def test_fill_keeps_valid_values_and_ignores_row_order(spark, values, gaps):
    df = _frame(spark, gaps[:len(values)], values)
    usable = min_observations(df, keep_key=True)
    a = ser.smoothed_series(usable).orderBy("date").collect()
    shuffled = min_observations(df.repartition(3).orderBy("ndvi"), keep_key=True)
    b = ser.smoothed_series(shuffled).orderBy("date").collect()
    assert [r.ndvi_smooth for r in a] == [r.ndvi_smooth for r in b]
    valid = sum(v is not None for v in values)
    for r, v in zip(a, values):
        if v is not None:
            assert r.ndvi_filled == v
        elif valid >= 3:
            assert r.ndvi_filled is not None
        else:
            assert r.ndvi_filled is None


def test_window_counts_and_site_boundaries(spark):
    from verdant.operators.sequences import forecast_windows, multivariate_windows
    rows = []
    # Site 1: five values (no forecast window); site 2: six values (one);
    # site 3: twelve values with two NULLs (five windows over ten values).
    for lat, vals in ((1.0, [0.1] * 5), (2.0, [0.2] * 6),
                      (3.0, [0.3, None, 0.4, 0.5, None] + [0.6] * 7)):
        for i, v in enumerate(vals):
            rows.append((lat, 0.0, START + dt.timedelta(days=i), v, 20.0 + i, 50.0))
    df = spark.createDataFrame(rows, "lat double, lon double, date date, ndvi double, "
                                     "temperature double, humidity double")
    fw = forecast_windows(df, 5).collect()
    per_site = {}
    for r in fw:
        per_site[r.lat] = per_site.get(r.lat, 0) + 1
        assert len(r.x) == 5 and None not in r.x
    assert per_site == {2.0: 1, 3.0: 5}
    mw = multivariate_windows(df, ["ndvi", "temperature", "humidity"], 3).collect()
    counts = {}
    for r in mw:
        counts[r.lat] = counts.get(r.lat, 0) + 1
        assert len(r.x) == 3 and all(len(step) == 3 for step in r.x)
    # m complete rows give m - L windows (the last complete window is left out).
    assert counts == {1.0: 2, 2.0: 3, 3.0: 7}
