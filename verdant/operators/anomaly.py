"""Error statistics and anomaly flags for forecasts and reconstructions.

Thresholds are pooled over all windows of all sites: their statistics are
computed as distributed aggregates, only the scalar threshold reaches the
driver, and it comes back as a literal in the flagging projection.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.operators.stats import exact_quantiles, scalars


def sigma_flags(errors: DataFrame, error_col: str = "error", k: float = 2.0) -> DataFrame:
    """Add ``threshold`` (mean + k population deviations) and ``anomaly``.

    A window is anomalous when its error is strictly above the threshold, so
    equal errors flag nothing.
    """
    errors = errors.persist()          # read by the statistics and the flags
    mu, sd = scalars(errors, F.avg(error_col), F.stddev_pop(error_col))
    thr = None if mu is None else mu + k * sd
    t = F.lit(thr).cast("double")
    return errors.withColumns({"threshold": t, "anomaly": F.col(error_col) > t})


def reconstruction_error(windows: DataFrame, features: list[str], x: str = "x",
                         recon: str = "recon") -> DataFrame:
    """MSE and MAE over all cells of each window, and MAE per feature.

    ``x`` and ``recon`` are equal-shape ``array<array<double>>`` columns (steps
    by features).  Higher-order functions keep the arithmetic in the JVM.
    """
    cells = F.flatten(F.col(x))
    rcells = F.flatten(F.col(recon))
    diffs = F.zip_with(cells, rcells, lambda a, b: a - b)
    n = F.size(diffs).cast("double")
    mse = F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d * d) / n
    mae = F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + F.abs(d)) / n
    out = {"mse": mse, "mae": mae}
    for j, f in enumerate(features):
        col_x = F.transform(F.col(x), lambda step: step[j])
        col_r = F.transform(F.col(recon), lambda step: step[j])
        d = F.zip_with(col_x, col_r, lambda a, b: F.abs(a - b))
        out[f"mae_{f}"] = (F.aggregate(d, F.lit(0.0), lambda acc, v: acc + v)
                           / F.size(d).cast("double"))
    return windows.withColumns(out)


def percentile_flags(errors: DataFrame, error_col: str, feature_cols: list[str],
                     q: float = 0.95) -> DataFrame:
    """Flag errors strictly above the exact q-quantile of all windows' errors.

    Per-feature errors share one threshold: the q-quantile of all of them
    pooled.  Quantiles interpolate linearly at q*(N-1) of the sorted values.
    """
    errors = errors.persist()          # read by several selection passes
    (thr,) = exact_quantiles(errors, error_col, [q])
    pooled = None
    for c in feature_cols:
        part = errors.select(F.col(c).alias("_e"))
        pooled = part if pooled is None else pooled.unionByName(part)
    (fthr,) = exact_quantiles(pooled, "_e", [q]) if pooled is not None else (None,)
    t, ft = F.lit(thr).cast("double"), F.lit(fthr).cast("double")
    cols = {"threshold": t, "anomaly": F.col(error_col) > t, "feature_threshold": ft}
    for c in feature_cols:
        cols[f"flag_{c.removeprefix('mae_')}"] = F.col(c) > ft
    return errors.withColumns(cols)


def approx_percentile_count(errors: DataFrame, error_col: str, q: float = 0.95,
                            accuracy: int = 10_000) -> DataFrame:
    """One row: window count, an approximate q-quantile and the count above it.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, so this works for any number of windows; with the default accuracy
    the rank error is at most N / 10000.
    """
    errors = errors.persist()
    n, thr = scalars(errors, F.count(F.lit(1)),
                     F.percentile_approx(error_col, q, accuracy))
    (above,) = scalars(errors, F.count_if(F.col(error_col) > F.lit(thr).cast("double")))
    return errors.sparkSession.createDataFrame(
        [(n, thr, above)], "n_windows bigint, threshold double, n_anomalies bigint")


def anomaly_summary(flagged: DataFrame, error_col: str = "error") -> DataFrame:
    """One row: windows, anomalies, anomaly rate (%), error mean and deviation."""
    n = F.count(F.lit(1))
    k = F.count_if(F.col("anomaly"))
    return flagged.agg(
        n.alias("n_windows"),
        k.alias("n_anomalies"),
        F.try_divide(k.cast("double") * F.lit(100.0), n.cast("double")).alias("anomaly_rate_pct"),
        F.avg(error_col).alias("error_mean"),
        F.stddev_pop(error_col).alias("error_std"))


def error_density(errors: DataFrame, error_col: str = "error", grid: int = 200) -> DataFrame:
    """Gaussian kernel density of errors on an even grid (Scott's bandwidth).

    h = s * n^(-1/5) with s the sample deviation.  Every error contributes to
    every grid point: each row is expanded to the grid and the contributions
    are summed per grid index with a partial (map-side) aggregate, so the
    shuffle carries at most ``grid`` rows per task.
    """
    errors = errors.persist()
    n, s, lo, hi = scalars(errors, F.count(error_col), F.stddev_samp(error_col),
                           F.min(error_col), F.max(error_col))
    spark = errors.sparkSession
    schema = "grid_index int, x double, density double"
    if n is None or n < 2 or s is None or s == 0:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    step = (hi - lo) / (grid - 1)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    gi = F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("grid_index")
    x = F.lit(lo) + F.col("grid_index").cast("double") * F.lit(step)
    z = (x - F.col("e")) / F.lit(h)
    contrib = F.exp(-(z * z) / F.lit(2.0))
    return (errors.select(F.col(error_col).alias("e")).where(F.col("e").isNotNull())
            .select("e", gi)
            .groupBy("grid_index").agg(F.sum(contrib).alias("_s"))
            .select(F.col("grid_index").cast("int"), x.alias("x"),
                    (F.col("_s") * F.lit(norm)).alias("density")))
