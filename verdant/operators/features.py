"""Site features and phenology from smoothed series, in one aggregation.

The features and the season dates share the windowed input and one hash
aggregate keyed on the site, so the whole site table costs a single exchange
after the clean observations are built.

Missing values propagate: a series still holding NULL after filling makes its
means, extremes, deviations, range, decline, recovery and correlation NULL
(each aggregate is wrapped in ``when(count(v) == count(*))``), while threshold
counts treat NULL as false and still divide by the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.config import DEFAULTS, SITE_FEATURES, Settings
from verdant.operators.series import KEY, site_window, smoothed_series, whole_site

FEATURE_COLUMNS = ("lat", "lon", "n_obs", *SITE_FEATURES)
PHENOLOGY_COLUMNS = ("green_up_date", "peak_date", "senescence_date", "peak_ndvi",
                     "season_length")


def _complete(v: str) -> Column:
    return F.count(F.col(v)) == F.count(F.lit(1))


def _if_complete(v: str, agg: Column) -> Column:
    return F.when(_complete(v), agg)


def _with_helpers(smoothed: DataFrame, key: str = KEY, s: str = "_smooth") -> DataFrame:
    """Window columns the aggregate needs: step differences and the site maximum."""
    w = site_window(key)
    nd = F.col(f"ndvi{s}")
    return smoothed.withColumns({
        "_ndvi_step": nd - F.lag(nd, 1).over(w),
        "_ndvi_site_max": F.max(nd).over(whole_site(key)),
    })


def feature_aggregates(settings: Settings = DEFAULTS, s: str = "_smooth") -> list[Column]:
    """Aggregate expressions of the nineteen features over one site's rows."""
    nd, nw, ev, sv = (f"{x}{s}" for x in ("ndvi", "ndwi", "evi", "savi"))
    n = F.count(F.lit(1))
    eps = F.lit(settings.constant_eps)
    ndvi_stress = F.lit(settings.ndvi_stress)
    ndwi_stress = F.lit(settings.ndwi_stress)
    peak_pos = F.coalesce(F.min(F.when(F.col(nd).isNull(), F.col("pos"))),
                          F.min(F.when(F.col(nd) == F.col("_ndvi_site_max"), F.col("pos"))))
    sd_a, sd_b = F.stddev_pop(nd), F.stddev_pop(nw)
    both_complete = _complete(nd) & _complete(nw)
    corr = (F.when(n <= F.lit(2), F.lit(0.0))
             .when(~both_complete, F.lit(None).cast("double"))
             .when((sd_a < eps) | (sd_b < eps), F.lit(None).cast("double"))
             .otherwise(F.covar_pop(nd, nw) / (sd_a * sd_b)))
    last_value = F.max_by(F.col(nd), F.col("pos"))
    return [
        n.alias("n_obs"),
        _if_complete(nd, F.max(nd)).alias("ndvi_max"),
        _if_complete(nd, F.min(nd)).alias("ndvi_min"),
        _if_complete(nd, F.avg(nd)).alias("ndvi_mean"),
        _if_complete(nd, F.stddev_pop(nd)).alias("ndvi_std"),
        _if_complete(nd, F.max(nd) - F.min(nd)).alias("ndvi_range"),
        _if_complete(nd, F.min("_ndvi_step")).alias("ndvi_max_decline"),
        _if_complete(nd, last_value - F.min(nd)).alias("ndvi_recovery"),
        F.count_if(F.col(nd) < ndvi_stress).alias("ndvi_below_thresh"),
        (peak_pos.cast("double") / n.cast("double")).alias("peak_timing"),
        _if_complete(nw, F.avg(nw)).alias("ndwi_mean"),
        _if_complete(nw, F.min(nw)).alias("ndwi_min"),
        (F.count_if(F.col(nw) < ndwi_stress) / n).alias("ndwi_stress_fraction"),
        _if_complete(ev, F.avg(ev)).alias("evi_mean"),
        _if_complete(ev, F.max(ev)).alias("evi_max"),
        _if_complete(ev, F.stddev_pop(ev)).alias("evi_std"),
        _if_complete(sv, F.avg(sv)).alias("savi_mean"),
        _if_complete(sv, F.max(sv)).alias("savi_max"),
        corr.alias("ndvi_ndwi_corr"),
        (F.count_if((F.col(nd) < ndvi_stress) & (F.col(nw) < ndwi_stress)) / n)
        .alias("dual_stress_fraction"),
    ]


def phenology_aggregates(settings: Settings = DEFAULTS, s: str = "_smooth") -> list[Column]:
    """Green-up, peak and senescence dates, peak value and season length.

    Green-up is the first date with smoothed NDVI strictly above the season
    threshold and senescence the last; dips between them are ignored.  With
    no value above it, the season is the site's whole span.  The peak is the
    first maximum, or the first NULL if the series holds one.  Dates are unique
    per site, so the earliest qualifying date is also the earliest position.
    """
    nd = F.col(f"ndvi{s}")
    above = nd > F.lit(settings.season_threshold)
    green = F.coalesce(F.min(F.when(above, F.col("date"))), F.min("date"))
    senes = F.coalesce(F.max(F.when(above, F.col("date"))), F.max("date"))
    peak_date = F.coalesce(F.min(F.when(nd.isNull(), F.col("date"))),
                           F.min(F.when(nd == F.col("_ndvi_site_max"), F.col("date"))))
    return [
        green.alias("green_up_date"),
        peak_date.alias("peak_date"),
        senes.alias("senescence_date"),
        F.when(F.count(nd) == F.count(F.lit(1)), F.max(nd)).alias("peak_ndvi"),
        F.datediff(senes, green).cast("int").alias("season_length"),
    ]


def site_features(usable: DataFrame, settings: Settings = DEFAULTS,
                  with_phenology: bool = False, key: str = KEY,
                  within: tuple[str, ...] = ()) -> DataFrame:
    """One row per usable site with its nineteen features (and optionally phenology).

    ``usable`` holds the clean observation rows of sites that passed
    ``min_observations``, with the same ``within``; these columns come first.
    """
    smoothed = _with_helpers(smoothed_series(usable, key=key), key)
    aggs = feature_aggregates(settings)
    cols = list(FEATURE_COLUMNS)
    if with_phenology:
        aggs += phenology_aggregates(settings)
        cols += list(PHENOLOGY_COLUMNS)
    return smoothed.groupBy(key, "lat", "lon", *within).agg(*aggs).select(*within, *cols)


def features_from_smoothed(smoothed: DataFrame, settings: Settings = DEFAULTS,
                           with_phenology: bool = False, key: str = KEY) -> DataFrame:
    """As :func:`site_features`, for input that already carries smoothed columns."""
    df = _with_helpers(smoothed, key)
    aggs = feature_aggregates(settings)
    cols = list(FEATURE_COLUMNS)
    if with_phenology:
        aggs += phenology_aggregates(settings)
        cols += list(PHENOLOGY_COLUMNS)
    return df.groupBy(key, "lat", "lon").agg(*aggs).select(*cols)


class NoUsableSites(ValueError):
    """Raised when no site has enough observations to build features."""


def require_sites(features: DataFrame) -> DataFrame:
    """Fail with a clear error when the site table is empty (one tiny job)."""
    if features.isEmpty():
        raise NoUsableSites("no site has enough observations to build features")
    return features


__all__ = ["FEATURE_COLUMNS", "PHENOLOGY_COLUMNS", "site_features",
           "features_from_smoothed", "feature_aggregates", "phenology_aggregates",
           "require_sites", "NoUsableSites", "Window"]
