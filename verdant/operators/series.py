"""Per-site time series: positions, gap fill, smoothing and series records.

All steps are window functions over ``Window.partitionBy(site_key).orderBy(date)``
on the clean observation table.  That table holds one row per site and date,
so a window partition holds at most one row per distinct date, however many
raw deliveries a site received; the exchange feeding the windows is also the
one the per-site aggregates reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.config import DEFAULTS, INDICES, SAVGOL_5_2, SAVGOL_5_2_NORM
from verdant.operators.observations import site_key

KEY = "site_key"


def site_window(key: str = KEY) -> Window:
    """Rows of one site in date order."""
    return Window.partitionBy(key).orderBy("date")


def whole_site(key: str = KEY) -> Window:
    """All rows of one site as one frame, ordered like :func:`site_window`."""
    return (Window.partitionBy(key).orderBy("date")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))


def ensure_site_key(df: DataFrame, key: str = KEY) -> DataFrame:
    return df if key in df.columns else df.withColumn(key, site_key())


def with_positions(df: DataFrame, key: str = KEY) -> DataFrame:
    """Add ``pos`` (zero-based rank in date order), ``elapsed_days`` and ``n_obs``."""
    df = ensure_site_key(df, key)
    cols = {
        "pos": (F.row_number().over(site_window(key)) - 1).cast("int"),
        "elapsed_days": F.datediff(F.col("date"), F.min("date").over(whole_site(key))),
    }
    if "n_obs" not in df.columns:
        cols["n_obs"] = F.count(F.lit(1)).over(whole_site(key))
    return df.withColumns(cols)


def _valid_point(v: str) -> Column:
    return F.when(F.col(v).isNotNull(), F.struct(F.col("elapsed_days").alias("t"),
                                                 F.col(v).alias("v")))


def gap_fill(df: DataFrame, indices=INDICES, min_valid: int = DEFAULTS.min_valid_to_fill,
             key: str = KEY, suffix: str = "_filled") -> DataFrame:
    """Fill NULLs of each index by linear interpolation in elapsed days.

    A series with fewer than ``min_valid`` valid values is returned as is.
    Otherwise an inner gap takes ``v0 + (v1 - v0) * (t - t0) / (t1 - t0)``
    from the nearest valid values before and after; leading gaps take the
    first valid value and trailing gaps the last.  No rows are added.
    Expects ``with_positions`` columns.  The previous valid point is a running
    ``last(... ignore nulls)``; the next one a ``lead ... IGNORE NULLS``, which
    avoids re-scanning a frame to the end of the site for every row.  The
    window values are computed once as columns and the arithmetic refers to
    them, which keeps the plan small.
    """
    w, whole = site_window(key), whole_site(key)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    windowed = {}
    for v in indices:
        windowed[f"_prev_{v}"] = F.last(_valid_point(v), ignorenulls=True).over(running)
        windowed[f"_next_{v}"] = F.expr(
            f"lead(CASE WHEN `{v}` IS NOT NULL THEN named_struct('t', elapsed_days, 'v', `{v}`) END)"
            f" IGNORE NULLS OVER (PARTITION BY `{key}` ORDER BY date)")
        windowed[f"{v}_nvalid"] = F.count(F.col(v)).over(whole)
    df = df.withColumns(windowed)
    out = {}
    for v in indices:
        prev = F.col(f"_prev_{v}")
        nxt = F.coalesce(_valid_point(v), F.col(f"_next_{v}"))
        interp = prev["v"] + (nxt["v"] - prev["v"]) * (
            (F.col("elapsed_days") - prev["t"]).cast("double") / (nxt["t"] - prev["t"]).cast("double"))
        out[f"{v}{suffix}"] = (
            F.when(F.col(f"{v}_nvalid") < F.lit(min_valid), F.col(v))
             .when(F.col(v).isNotNull(), F.col(v))
             .when(prev.isNull(), nxt["v"])
             .when(nxt.isNull(), prev["v"])
             .otherwise(interp))
    # Helper columns (names starting with "_") are left for the caller's
    # projection to prune; dropping them here would re-analyse the plan.
    return df.withColumns(out)


def _weighted(terms: list[Column], weights: tuple[int, ...]) -> Column:
    acc = None
    for c, wt in zip(terms, weights):
        term = F.lit(float(wt)) * c
        acc = term if acc is None else acc + term
    return acc / F.lit(SAVGOL_5_2_NORM)


def savgol_smooth(df: DataFrame, indices=INDICES, min_valid: int = DEFAULTS.min_valid_to_fill,
                  key: str = KEY, src_suffix: str = "_filled",
                  suffix: str = "_smooth") -> DataFrame:
    """Five-point, second-order Savitzky-Golay filter over row positions.

    Interior rows use the centred weights; the first two and last two rows
    use the polynomial fitted to the first or last full window.  Date spacing
    is ignored and the output is not clipped.  Series that were left
    unfilled (too few valid values) stay unchanged; a series shorter than five
    rows is returned as filled, since a three-point quadratic fit reproduces
    its input.  Expects ``gap_fill`` columns.  The eight neighbours of each
    row are computed once as window columns; the weights are plain arithmetic.
    """
    w = site_window(key)
    shifted = {}
    for v in indices:
        f = F.col(f"{v}{src_suffix}")
        for k in range(1, 5):
            shifted[f"_lag{k}_{v}"] = F.lag(f, k).over(w)
            shifted[f"_lead{k}_{v}"] = F.lead(f, k).over(w)
    df = df.withColumns(shifted)
    pos, n = F.col("pos"), F.col("n_obs")
    out = {}
    for v in indices:
        f = F.col(f"{v}{src_suffix}")
        lag = {k: F.col(f"_lag{k}_{v}") for k in range(1, 5)}
        lead = {k: F.col(f"_lead{k}_{v}") for k in range(1, 5)}
        first = _weighted([f, lead[1], lead[2], lead[3], lead[4]], SAVGOL_5_2["first"])
        second = _weighted([lag[1], f, lead[1], lead[2], lead[3]], SAVGOL_5_2["second"])
        centre = _weighted([lag[2], lag[1], f, lead[1], lead[2]], SAVGOL_5_2["centre"])
        penult = _weighted([lag[3], lag[2], lag[1], f, lead[1]], SAVGOL_5_2["penultimate"])
        last = _weighted([lag[4], lag[3], lag[2], lag[1], f], SAVGOL_5_2["last"])
        out[f"{v}{suffix}"] = (
            F.when(F.col(f"{v}_nvalid") < F.lit(min_valid), F.col(v))
             .when(n < F.lit(5), f)
             .when(pos == F.lit(0), first)
             .when(pos == F.lit(1), second)
             .when(pos == n - F.lit(1), last)
             .when(pos == n - F.lit(2), penult)
             .otherwise(centre))
    return df.withColumns(out)


def smoothed_series(usable: DataFrame, indices=INDICES, key: str = KEY) -> DataFrame:
    """Positions, filled and smoothed values of every index for usable sites.

    ``usable`` holds clean observations of sites that passed the minimum
    row count (``min_observations``).
    """
    return savgol_smooth(gap_fill(with_positions(usable, key), indices, key=key),
                         indices, key=key)


def index_trends(smoothed: DataFrame) -> DataFrame:
    """Slope per day and total change of every smoothed index, one row per site.

    The slope is that of the least-squares line over the dates; the change is the last
    value less the first.  Rows without a value are left out for that index, and with
    fewer than two others both are NULL.
    """
    aggs = [F.count(F.lit(1)).alias("n_obs")]
    for v in INDICES:
        value = F.col(f"{v}_smooth")
        day = F.when(value.isNotNull(), F.col("elapsed_days"))
        enough = F.count(value) >= 2
        aggs += [F.when(enough, F.regr_slope(value, F.col("elapsed_days"))).alias(f"{v}_slope"),
                 F.when(enough, F.max_by(value, day) - F.min_by(value, day)).alias(f"{v}_change")]
    return smoothed.groupBy("site_key", "lat", "lon").agg(*aggs).drop("site_key")


def build_series(usable: DataFrame, indices=INDICES) -> DataFrame:
    """One record per site: its dates in order and aligned value arrays.

    Element i of every array belongs to ``dates[i]``; NULL values keep their
    place.  A site's record holds one element per distinct date.
    """
    df = ensure_site_key(usable)
    rec = F.array_sort(F.collect_list(F.struct("date", *indices)))
    grouped = df.groupBy(KEY, "lat", "lon").agg(F.count(F.lit(1)).alias("n_obs"),
                                               rec.alias("rec"))
    return grouped.select(
        "lat", "lon", "n_obs",
        F.col("rec.date").alias("dates"),
        *[F.col(f"rec.{v}").alias(v) for v in indices])
