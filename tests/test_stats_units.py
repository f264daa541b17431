"""Distributed exact quantiles, histograms, density and anomaly flags."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.operators import anomaly as an
from verdant.operators.reports import histogram
from verdant.operators.stats import exact_quantiles, grouped_exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.repeat([0.5, 2.0], 200)])
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    probs = [0.0, 0.25, 0.5, 0.8, 0.95, 1.0]
    got = exact_quantiles(df, "v", probs)
    assert got == pytest.approx(list(np.quantile(vals, probs)), abs=1e-12)
    assert exact_quantiles(df.where("v > 100"), "v", [0.5]) == [None]


def test_grouped_quantiles(spark):
    rows = [("a", float(i)) for i in range(11)] + [("b", 3.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = grouped_exact_quantiles(df, "g", "v", [0.25, 0.5])
    assert got["a"] == [2.5, 5.0] and got["b"] == [3.0, 3.0]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (0.5,), (None,)], "x double")
    rows = {r.bin: r for r in histogram(df, "x", 50).collect()}
    assert len(rows) == 50 and sum(r["count"] for r in rows.values()) == 3
    assert rows[50]["count"] == 1 and rows[1]["count"] == 1
    const = histogram(spark.createDataFrame([(0.3,), (0.3,)], "x double"), "x").collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in const] == [(1, 0.3, 0.3, 2)]
    assert histogram(spark.createDataFrame([(None,)], "x double"), "x").count() == 0


def test_sigma_flags_equal_errors_flag_nothing(spark):
    df = spark.createDataFrame([(0.2,)] * 5, "error double")
    assert an.sigma_flags(df).where("anomaly").count() == 0
    df = spark.createDataFrame([(0.0,)] * 20 + [(5.0,)], "error double")
    assert [r.error for r in an.sigma_flags(df).where("anomaly").collect()] == [5.0]


def test_error_density_against_numpy(spark):
    errs = [0.1, 0.2, 0.2, 0.5, 0.9, 1.3]
    df = spark.createDataFrame([(e,) for e in errs], "error double")
    out = sorted(an.error_density(df, "error", 200).collect())
    e = np.asarray(errs)
    h = e.std(ddof=1) * len(e) ** (-0.2)
    grid = np.linspace(e.min(), e.max(), 200)
    dens = np.exp(-((grid[:, None] - e[None, :]) / h) ** 2 / 2).sum(axis=1) / (
        len(e) * h * math.sqrt(2 * math.pi))
    assert [r.density for r in out] == pytest.approx(list(dens), rel=1e-9)
    one = spark.createDataFrame([(0.4,)], "error double")
    assert an.error_density(one, "error").count() == 0


def test_percentile_flags_and_approx(spark):
    rows = [(float(i), float(i % 7), float(i % 5), float(i % 3)) for i in range(1000)]
    df = spark.createDataFrame(rows, "mse double, mae_ndvi double, mae_temperature double, "
                                     "mae_humidity double")
    flagged = an.percentile_flags(df, "mse", ["mae_ndvi", "mae_temperature", "mae_humidity"])
    thr = flagged.first()["threshold"]
    assert thr == pytest.approx(np.quantile(np.arange(1000.0), 0.95))
    assert flagged.where("anomaly").count() == 50
    approx = an.approx_percentile_count(df, "mse").first()
    assert approx.n_windows == 1000
    assert np.quantile(np.arange(1000.0), 0.94) <= approx.threshold <= np.quantile(
        np.arange(1000.0), 0.96)
    assert abs(approx.n_anomalies - 50) <= 10
    same = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0)] * 10,
                                 "mse double, mae_ndvi double, mae_temperature double, "
                                 "mae_humidity double")
    f2 = an.percentile_flags(same, "mse", ["mae_ndvi", "mae_temperature", "mae_humidity"])
    assert f2.where("anomaly OR flag_ndvi OR flag_temperature OR flag_humidity").count() == 0


def test_reconstruction_error_shapes(spark):
    x = [[1.0, 10.0], [3.0, 10.0]]
    recon = [[2.0, 10.0], [2.0, 12.0]]
    df = spark.createDataFrame([(x, recon)], "x array<array<double>>, recon array<array<double>>")
    r = an.reconstruction_error(df, ["a", "b"]).first()
    assert r.mse == pytest.approx((1 + 0 + 1 + 4) / 4)
    assert r.mae == pytest.approx((1 + 0 + 1 + 2) / 4)
    assert r.mae_a == pytest.approx(1.0) and r.mae_b == pytest.approx(1.0)


def test_an_iterative_fit_gets_few_partitions(spark):
    from verdant.operators.stats import in_few_tasks
    data = in_few_tasks(spark.range(0, 100, 1, 16))
    assert data.rdd.getNumPartitions() == 1 and data.count() == 100
