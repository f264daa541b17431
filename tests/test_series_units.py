"""Hand-made series: fill, smoothing, features and season dates."""

import datetime as dt
import math

import numpy as np
import pytest

from verdant.operators import series as ser
from verdant.operators.features import site_features
from verdant.operators.observations import merge_observations, min_observations

DAYS = [0, 5, 10, 20, 25, 30, 35, 45, 50, 55]
RAW = [None, 0.2, 0.3, None, 0.6, 0.8, 0.7, 0.4, 0.2, None]
FILLED = [0.2, 0.2, 0.3, 0.5, 0.6, 0.8, 0.7, 0.4, 0.2, 0.2]
SMOOTHED = [0.182857, 0.228571, 0.317143, 0.465714, 0.651429, 0.757143, 0.682857,
            0.417143, 0.268571, 0.162857]
START = dt.date(2024, 3, 1)


def _obs(spark, values_by_site, ndwi=-0.1):
    rows = []
    for (lat, lon), (days, vals) in values_by_site.items():
        for d, v in zip(days, vals):
            rows.append((lat, lon, START + dt.timedelta(days=d), v, ndwi, 0.3, 0.2))
    return spark.createDataFrame(
        rows, "lat double, lon double, date date, ndvi double, ndwi double, evi double, savi double")


def _numpy_savgol(f):
    """Window-5 quadratic fit by least squares, ends from the end windows."""
    f = np.asarray(f, dtype=float)
    n = len(f)
    x = np.arange(5) - 2.0
    vander = np.vander(x, 3, increasing=True)
    proj = vander @ np.linalg.pinv(vander)
    out = np.empty(n)
    for i in range(2, n - 2):
        out[i] = proj[2] @ f[i - 2:i + 3]
    out[0], out[1] = proj[0] @ f[:5], proj[1] @ f[:5]
    out[n - 2], out[n - 1] = proj[3] @ f[-5:], proj[4] @ f[-5:]
    return out


def test_worked_series_fill_and_smooth(spark):
    df = _obs(spark, {(30.0, 75.0): (DAYS, RAW)})
    usable = min_observations(df, keep_key=True)
    rows = (ser.smoothed_series(usable).orderBy("date")
            .select("ndvi_filled", "ndvi_smooth").collect())
    assert [r.ndvi_filled for r in rows] == pytest.approx(FILLED, abs=1e-12)
    assert [r.ndvi_smooth for r in rows] == pytest.approx(SMOOTHED, abs=1e-6)
    assert [r.ndvi_smooth for r in rows] == pytest.approx(list(_numpy_savgol(FILLED)), abs=1e-12)


def test_worked_series_features_and_season(spark):
    df = _obs(spark, {(30.0, 75.0): (DAYS, RAW)})
    row = site_features(min_observations(df, keep_key=True), with_phenology=True).collect()[0]
    assert row.ndvi_max == pytest.approx(0.757143, abs=1e-6)
    assert row.ndvi_min == pytest.approx(0.162857, abs=1e-6)
    assert row.ndvi_mean == pytest.approx(0.413429, abs=1e-6)
    assert row.ndvi_std == pytest.approx(0.207485, abs=1e-6)
    assert row.ndvi_range == pytest.approx(0.594286, abs=1e-6)
    assert row.ndvi_max_decline == pytest.approx(-0.265714, abs=1e-6)
    assert row.ndvi_recovery == pytest.approx(0.0, abs=1e-12)
    assert row.ndvi_below_thresh == 5
    assert row.peak_timing == pytest.approx(0.5)
    assert row.green_up_date == START + dt.timedelta(days=10)
    assert row.peak_date == START + dt.timedelta(days=30)
    assert row.senescence_date == START + dt.timedelta(days=45)
    assert row.season_length == 35
    # A constant NDWI series has no correlation, and no error is raised.
    assert row.ndvi_ndwi_corr is None


def test_site_row_minimum_and_short_series(spark):
    nine = (list(range(9)), [0.5] * 9)
    ten_two_valid = (list(range(10)), [0.4, None, None, None, 0.6, None, None, None, None, None])
    three_valid = (list(range(10)), [0.4, None, None, None, 0.6, None, None, None, None, 0.1])
    df = _obs(spark, {(1.0, 1.0): nine, (2.0, 2.0): ten_two_valid, (3.0, 3.0): three_valid})
    usable = min_observations(df, keep_key=True)
    sites = {(r.lat, r.lon) for r in usable.select("lat", "lon").distinct().collect()}
    assert sites == {(2.0, 2.0), (3.0, 3.0)}
    sm = {(r.lat, r.date): r for r in ser.smoothed_series(usable).collect()}
    # Two valid values: the series is returned unchanged, NULLs included.
    assert sm[(2.0, START + dt.timedelta(days=1))].ndvi_smooth is None
    assert sm[(2.0, START)].ndvi_smooth == 0.4
    # Three valid values: filled and smoothed.
    assert all(sm[(3.0, START + dt.timedelta(days=d))].ndvi_filled is not None for d in range(10))
    feats = {r.lat: r for r in site_features(usable).collect()}
    assert feats[2.0].ndvi_mean is None and feats[2.0].ndvi_ndwi_corr is None
    assert feats[2.0].peak_timing == pytest.approx(0.1)
    assert feats[3.0].ndvi_mean is not None


def test_rising_series_and_ties(spark):
    rising = (list(range(10)), [0.1 * i for i in range(10)])
    plateau = (list(range(10)), [0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5])
    low = (list(range(10)), [0.1] * 10)
    df = _obs(spark, {(1.0, 1.0): rising, (2.0, 2.0): plateau, (3.0, 3.0): low})
    feats = {r.lat: r for r in site_features(min_observations(df, keep_key=True),
                                             with_phenology=True).collect()}
    assert feats[1.0].ndvi_max_decline > 0
    # Equal maxima: the earliest counts as the peak.
    assert feats[2.0].peak_timing == pytest.approx(0.0)
    # Never above the season threshold: the season is the whole span.
    assert feats[3.0].green_up_date == START
    assert feats[3.0].senescence_date == START + dt.timedelta(days=9)
    assert feats[3.0].season_length == 9


def test_merge_masks_and_averages_repeated_dates(spark):
    cols = ("system_index string, b11 int, b12 int, b2 int, b3 int, b4 int, b8 int, "
            "evi double, ndvi double, ndwi double, savi double, date date, lat double, "
            "lon double, geo string, area_id string, fetched_at timestamp_ntz")
    d = dt.date(2024, 1, 1)
    t1, t2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    nan = float("nan")
    rows = [
        # the same sample delivered twice counts once
        ("s1", 1, 1, 1, 1, 1, 1, 1.5, 0.2, -1.0, 1.0, d, 1.0, 2.0, "g", "A2", t1),
        ("s1", 1, 1, 1, 1, 1, 1, 1.5, 0.2, -1.0, 1.0, d, 1.0, 2.0, "g", "A2", t2),
        # a reprocessed sample of the same site and date
        ("s2", 3, 3, 3, 3, 3, 3, 0.5, 0.4, nan, 1.0001, d, 1.0, 2.0, "g", "A1", t1),
        # a neighbour one unit in the last place away is another site
        ("s3", None, None, None, None, None, None, None, None, None, None, d, 1.0000000000000002,
         2.0, "g", "A1", t1),
    ]
    out = {(r.lat, r.lon): r for r in merge_observations(spark.createDataFrame(rows, cols)).collect()}
    r = out[(1.0, 2.0)]
    assert r.n_samples == 2 and r.area_id == "A1"
    assert r.ndvi == pytest.approx(0.3) and r.ndwi == -1.0 and r.savi == 1.0
    assert r.evi == 0.5 and r.b2 == 2.0
    other = out[(1.0000000000000002, 2.0)]
    assert other.n_samples == 1 and other.ndvi is None and other.b2 is None
    assert not math.isnan(r.ndwi)
