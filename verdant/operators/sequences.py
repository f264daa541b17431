"""Sequence windows, splits and scaling for the sequence models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.operators.observations import site_key
from verdant.operators.stats import exact_quantiles, scalars, unit_hash


def _ordered(df: DataFrame, key: str = "site_key",
             within: str | None = None) -> tuple[DataFrame, Window]:
    """Rows keyed by site (and optionally by a split column) in date order."""
    df = df if key in df.columns else df.withColumn(key, site_key())
    if within:
        df = df.withColumn(key, F.concat_ws("|", F.col(key), F.col(within)))
    return df, Window.partitionBy(key).orderBy("date")


def forecast_windows(obs: DataFrame, length: int = 5, value: str = "ndvi") -> DataFrame:
    """Windows of the ``length`` previous non-NULL values and the next as target.

    Rows with a NULL value are skipped; a series of m values gives
    ``max(m - length, 0)`` windows, and windows never cross sites.
    """
    df, w = _ordered(obs.where(F.col(value).isNotNull()))
    lags = [F.lag(value, k).over(w) for k in range(length, 0, -1)]
    return (df.withColumns({"_pos": F.row_number().over(w) - 1, "x": F.array(*lags)})
            .where(F.col("_pos") >= length)
            .select("lat", "lon", F.col("date").alias("target_date"), "x",
                    F.col(value).alias("y")))


def latest_values(obs: DataFrame, length: int, value: str = "ndvi") -> DataFrame:
    """The ``length`` latest non-NULL values of each site, in date order, as ``x``.

    Sites with fewer values are left out; ``last_date`` is the date of the last one.
    """
    df = obs.where(F.col(value).isNotNull())
    df = df if "site_key" in df.columns else df.withColumn("site_key", site_key())
    newest = Window.partitionBy("site_key").orderBy(F.desc("date"))
    latest = df.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= length)
    sites = latest.groupBy("site_key", "lat", "lon").agg(
        F.array_sort(F.collect_list(F.struct("date", value))).alias("rows"))
    return sites.where(F.size("rows") == length).select(
        "lat", "lon", F.element_at("rows", -1)["date"].alias("last_date"),
        F.col(f"rows.{value}").alias("x"))


def multivariate_windows(rows: DataFrame, features: list[str], length: int = 10,
                         within: str | None = None) -> DataFrame:
    """Sliding ``length``-step windows of several features per site.

    Rows with any NULL feature are skipped; with ``within``, windows are cut
    separately inside each value of that column (a split).  For start positions 0 to
    m - length - 1, ``x`` holds the rows' feature vectors in date order, so a
    site of m rows gives ``max(m - length, 0)`` windows (the last complete
    window is left out, matching the sequence models' training layout).
    """
    complete = rows
    for f in features:
        complete = complete.where(F.col(f).isNotNull())
    df, w = _ordered(complete, within=within)
    vec = F.array(*[F.col(f).cast("double") for f in features])
    steps = [vec] + [F.lead(vec, k).over(w) for k in range(1, length)]
    n = F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding,
                                             Window.unboundedFollowing))
    return (df.withColumns({"_pos": F.row_number().over(w) - 1, "_n": n,
                            "x": F.array(*steps)})
            .where(F.col("_pos") < F.col("_n") - length)
            .select("lat", "lon", F.col("date").alias("start_date"), "x",
                    *([within] if within else [])))


def random_split(df: DataFrame, keys: list[str], test_fraction: float = 0.2,
                 seed: int = 42) -> DataFrame:
    """Add ``split``: 'test' for a seeded share of rows, else 'train'.

    Membership is a hash of the key columns and the seed, so it does not
    depend on row order or partitioning.
    """
    u = unit_hash(*[F.col(k) for k in keys], F.lit(seed))
    return df.withColumn("split", F.when(u < F.lit(test_fraction), F.lit("test"))
                                    .otherwise(F.lit("train")))


def chronological_split(df: DataFrame, q: float = 0.8, date_col: str = "date") -> DataFrame:
    """Add ``split``: train / val / test by two exact date quantiles over rows.

    ``cut1`` is the q-quantile of the day number over all rows; later rows
    are test.  ``cut2`` is the q-quantile over the remaining rows; later ones
    are validation.  Both quantiles count every row, repeated dates included.
    """
    d = F.unix_date(F.col(date_col))
    with_d = df.withColumn("_d", d).persist()   # two quantile passes and the split
    (cut1,) = exact_quantiles(with_d, "_d", [q])
    if cut1 is None:
        return df.withColumn("split", F.lit(None).cast("string"))
    (cut2,) = exact_quantiles(with_d.where(F.col("_d") <= F.lit(cut1)), "_d", [q])
    split = (F.when(F.col("_d") > F.lit(cut1), F.lit("test"))
              .when(F.col("_d") <= F.lit(cut2), F.lit("train"))
              .otherwise(F.lit("val")))
    return with_d.withColumn("split", split).drop("_d")


class MinMaxScaling:
    """Min-max scaling fitted on one DataFrame and applied to any other.

    A constant column scales to 0.  Only the per-column minimum and maximum
    reach the driver.
    """

    def __init__(self, columns: list[str]):
        self.columns = list(columns)
        self.bounds: dict[str, tuple[float | None, float | None]] = {}

    def fit(self, df: DataFrame) -> "MinMaxScaling":
        exprs = []
        for c in self.columns:
            exprs += [F.min(c), F.max(c)]
        vals = scalars(df, *exprs)
        self.bounds = {c: (vals[2 * i], vals[2 * i + 1]) for i, c in enumerate(self.columns)}
        return self

    def scaled(self, c: str) -> Column:
        lo, hi = self.bounds[c]
        if lo is None:
            return F.lit(None).cast("double")
        if hi == lo:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return (F.col(c) - F.lit(lo)) / F.lit(hi - lo)

    def transform(self, df: DataFrame, suffix: str = "_scaled") -> DataFrame:
        return df.withColumns({f"{c}{suffix}": self.scaled(c) for c in self.columns})
