"""Jobs over the per-site series: positions, fill, smoothing, features, seasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.config import DEFAULTS, INDICES
from verdant.operators import series as ser
from verdant.operators.features import (FEATURE_COLUMNS, PHENOLOGY_COLUMNS,
                                        features_from_smoothed, require_sites)
from verdant.operators.observations import distinct_sites, merge_observations, min_observations
from verdant.plans.inputs import point_exports, usable_observations
from verdant.plans.sql_fragments import (FEATURE_NAMES, SITE_TABLE_CTE, SMOOTHED_CTE,
                                         USABLE_CTE)
from verdant.session import work_dir
from verdant.sources.tables import read_written

FIRST_SITES = 6


def smoothed_observations(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Usable clean rows with positions, filled and smoothed index values.

    With ``as_of``, the series are those of the look-back window before it alone.
    """
    return ser.smoothed_series(usable_observations(spark, folder, as_of=as_of))


def elapsed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable row's position in date order and days since the site's first date."""
    return (ser.with_positions(usable_observations(spark, folder))
            .select("lat", "lon", "date", "pos", "elapsed_days", "n_obs"))


ELAPSED_DAYS_SQL = f"""WITH {USABLE_CTE}
SELECT lat, lon, date,
       CAST(row_number() OVER (PARTITION BY lat, lon ORDER BY date) - 1 AS INTEGER) AS pos,
       CAST(date - min(date) OVER (PARTITION BY lat, lon) AS INTEGER) AS elapsed_days,
       n_obs
FROM usable"""


def gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows with every index gap filled by linear interpolation in time."""
    filled = ser.gap_fill(ser.with_positions(usable_observations(spark, folder)))
    return filled.select("lat", "lon", "date", *[f"{v}_filled" for v in INDICES])


GAP_FILL_SQL = f"""WITH {SMOOTHED_CTE}
SELECT lat, lon, date, ndvi_filled, ndwi_filled, evi_filled, savi_filled FROM smoothed"""


def savgol_smooth(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows with every filled index smoothed by the 5-point quadratic filter."""
    return smoothed_observations(spark, folder).select(
        "lat", "lon", "date", *[f"{v}_smooth" for v in INDICES])


SAVGOL_SMOOTH_SQL = f"""WITH {SMOOTHED_CTE}
SELECT lat, lon, date, ndvi_smooth, ndwi_smooth, evi_smooth, savi_smooth FROM smoothed"""


def build_series(spark: SparkSession, folder: str) -> DataFrame:
    """One date-ordered series record per usable site, with aligned arrays."""
    return ser.build_series(usable_observations(spark, folder))


BUILD_SERIES_SQL = f"""WITH {USABLE_CTE}
SELECT lat, lon, CAST(count(*) AS BIGINT) AS n_obs,
       list(date ORDER BY date) AS dates,
       list(ndvi ORDER BY date) AS ndvi, list(ndwi ORDER BY date) AS ndwi,
       list(evi ORDER BY date) AS evi, list(savi ORDER BY date) AS savi
FROM usable GROUP BY lat, lon"""


def site_table(spark: SparkSession, folder: str, with_phenology: bool = True,
               as_of: str | None = None) -> DataFrame:
    """Features (and season dates) of every usable site; see :func:`smoothed_observations`."""
    return features_from_smoothed(smoothed_observations(spark, folder, as_of),
                                  with_phenology=with_phenology)


def site_features(spark: SparkSession, folder: str) -> DataFrame:
    """The nineteen model and report features of every usable site.

    The small site table is persisted so the emptiness check and the
    caller's action share one computation.
    """
    feats = site_table(spark, folder, with_phenology=False).persist()
    return require_sites(feats)


SITE_FEATURES_SQL = (f"WITH {SITE_TABLE_CTE}\nSELECT lat, lon, "
                     + ", ".join(FEATURE_NAMES) + " FROM site_table")


def site_season_summary(spark: SparkSession, folder: str,
                        out_path: str | None = None) -> DataFrame:
    """Write features plus green-up, peak and senescence dates of every usable site.

    Returns the rows at ``out_path`` (by default a new table).
    """
    out_path = out_path or work_dir(spark, "site-seasons")
    table = site_table(spark, folder).select(*FEATURE_COLUMNS, *PHENOLOGY_COLUMNS)
    table.write.mode("overwrite").parquet(out_path)
    return require_sites(read_written(table, out_path))


SITE_SEASON_SUMMARY_SQL = (f"WITH {SITE_TABLE_CTE}\nSELECT lat, lon, "
                           + ", ".join(FEATURE_NAMES)
                           + ", green_up_date, peak_date, senescence_date, peak_ndvi,"
                             " season_length FROM site_table")


TREND_AS_OF = "2025-10-01"


def progressive_stress(spark: SparkSession, folder: str, as_of: str = TREND_AS_OF) -> DataFrame:
    """How every site's indices change over the look-back window before ``as_of``.

    A negative ``ndvi_slope`` means growing stress.
    """
    return ser.index_trends(smoothed_observations(spark, folder, as_of))


# The smoothed series of the 100 days before the date.
RECENT_SMOOTHED_CTE = SMOOTHED_CTE.replace(
    "FROM masked GROUP BY lat, lon, date",
    f"FROM masked WHERE date >= DATE '{TREND_AS_OF}' - INTERVAL 100 DAY "
    f"AND date < DATE '{TREND_AS_OF}' GROUP BY lat, lon, date")
PROGRESSIVE_STRESS_SQL = f"""WITH {RECENT_SMOOTHED_CTE}
SELECT lat, lon, CAST(count(*) AS BIGINT) AS n_obs, """ + ", ".join(
    f"CASE WHEN count({v}_smooth) > 1 THEN regr_slope({v}_smooth, t) END AS {v}_slope, "
    f"CASE WHEN count({v}_smooth) > 1 THEN last({v}_smooth ORDER BY t) FILTER ({v}_smooth IS NOT NULL) "
    f"- first({v}_smooth ORDER BY t) FILTER ({v}_smooth IS NOT NULL) END AS {v}_change"
    for v in INDICES) + " FROM smoothed GROUP BY lat, lon"


def first_sites(spark: SparkSession, folder: str, n_sites: int = FIRST_SITES) -> DataFrame:
    """Raw and smoothed NDVI of the first usable sites in (lat, lon) order.

    The sites are chosen by their number of dates.  Only their rows are then read, with
    their coordinates pushed to the scan, and smoothed.
    """
    exports = point_exports(spark, folder)
    firsts = (distinct_sites(exports).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .where(F.col("n_dates") >= DEFAULTS.min_obs).orderBy("lat", "lon").limit(n_sites)
              .select("lat", "lon").collect())
    chosen = reduce(Column.__or__, [(F.col("lat") == lat) & (F.col("lon") == lon)
                                    for lat, lon in firsts], F.lit(False))
    usable = min_observations(merge_observations(exports.where(chosen)), keep_key=True)
    return ser.smoothed_series(usable).select("lat", "lon", "date", "ndvi", "ndvi_smooth")


FIRST_SITES_SQL = f"""WITH {SMOOTHED_CTE},
firsts AS (SELECT DISTINCT lat, lon FROM smoothed ORDER BY lat, lon LIMIT {FIRST_SITES})
SELECT s.lat, s.lon, s.date, s.ndvi, s.ndvi_smooth
FROM smoothed s JOIN firsts f ON s.lat = f.lat AND s.lon = f.lon"""
