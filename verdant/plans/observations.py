"""Jobs over the point export: cleaning, profiling and simple selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.config import INDICES
from verdant.functions.geo import geojson_point_lon_lat
from verdant.operators import observations as ops
from verdant.plans.inputs import clean_observations, point_exports, usable_observations
from verdant.plans.sql_fragments import CLEAN_OBSERVATIONS_CTE, USABLE_CTE
from verdant.session import work_dir
from verdant.sources.point_export import (read_original_export, read_point_export_csv,
                                          write_point_export_csv)
from verdant.sources.tables import read_written, write_partitions

# Parameters of the published runs.
AS_OF_DATE = "2025-10-01"
LOOKBACK_DAYS = 100

PASS_THROUGH = ("system_index", "date", "lat", "lon", "fetched_at")


def ingest_point_export(spark: SparkSession, folder: str,
                        out_path: str | None = None) -> DataFrame:
    """Write the clean observation table: one row per (lat, lon, date) from raw deliveries.

    Returns the table at ``out_path`` (by default a new one) as it is after the write.
    """
    out_path = out_path or work_dir(spark, "observations")
    obs = clean_observations(spark, folder)
    write_observations(obs, out_path)
    return read_written(obs, out_path)


INGEST_POINT_EXPORT_SQL = f"WITH {CLEAN_OBSERVATIONS_CTE}\nSELECT * FROM clean"


def write_observations(obs: DataFrame, path: str) -> None:
    """Write the observation table partitioned by date.

    Dynamic partition overwrite replaces exactly the dates present in
    ``obs`` and leaves every other date of an existing table intact, so a
    rerun over a trailing window is idempotent.
    """
    write_partitions(obs, path, ["date"])


def import_original_export(spark: SparkSession, path: str) -> DataFrame:
    """Clean observations from CSV files as the satellite service exports them."""
    exports = read_original_export(spark, path)
    return ops.merge_observations(exports).drop("area_id")


def mask_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every export row with index values outside [-1, 1], NaN or NULL blanked."""
    exports = point_exports(spark, folder)
    return ops.mask_indices(exports).select(*PASS_THROUGH, *INDICES)


MASK_OUT_OF_RANGE_SQL = """
SELECT system_index, date, lat, lon, fetched_at,
  CASE WHEN NOT isnan(ndvi) AND ndvi BETWEEN -1.0::DOUBLE AND 1.0::DOUBLE THEN ndvi END AS ndvi,
  CASE WHEN NOT isnan(ndwi) AND ndwi BETWEEN -1.0::DOUBLE AND 1.0::DOUBLE THEN ndwi END AS ndwi,
  CASE WHEN NOT isnan(evi) AND evi BETWEEN -1.0::DOUBLE AND 1.0::DOUBLE THEN evi END AS evi,
  CASE WHEN NOT isnan(savi) AND savi BETWEEN -1.0::DOUBLE AND 1.0::DOUBLE THEN savi END AS savi
FROM point_samples
"""


def clip_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every export row with index values clamped into [-1, 1]."""
    exports = point_exports(spark, folder)
    return ops.clip_indices(exports).select(*PASS_THROUGH, *INDICES)


CLIP_RANGE_SQL = "SELECT system_index, date, lat, lon, fetched_at, " + ", ".join(
    f"CASE WHEN isnan({v}) THEN NULL WHEN {v} < -1.0::DOUBLE THEN -1.0::DOUBLE "
    f"WHEN {v} > 1.0::DOUBLE THEN 1.0::DOUBLE ELSE {v} END AS {v}"
    for v in ("ndvi", "ndwi", "evi", "savi")) + " FROM point_samples"


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct sites and date span of the export."""
    return ops.dataset_profile(point_exports(spark, folder))


DATASET_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (lat, lon)) AS BIGINT) AS n_sites,
       min(date) AS first_date, max(date) AS last_date
FROM point_samples
"""


def distinct_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Every exact site with its rows, distinct dates and date span."""
    return ops.distinct_sites(point_exports(spark, folder))


DISTINCT_SITES_SQL = """
SELECT lat, lon, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT date) AS BIGINT) AS n_dates,
       min(date) AS first_date, max(date) AS last_date
FROM point_samples GROUP BY lat, lon
"""


def min_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows of sites with at least ten dates, with the site's row count."""
    return (usable_observations(spark, folder, keep_key=False)
            .select("lat", "lon", "date", *INDICES, "n_obs"))


MIN_OBSERVATIONS_SQL = (f"WITH {USABLE_CTE}\n"
                        "SELECT lat, lon, date, ndvi, ndwi, evi, savi, n_obs FROM usable")


def trailing_window(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows of the 100 days before the as-of date (exclusive)."""
    return ops.trailing_window(point_exports(spark, folder), AS_OF_DATE, LOOKBACK_DAYS)


TRAILING_WINDOW_SQL = f"""
SELECT * FROM point_samples
WHERE date >= DATE '{AS_OF_DATE}' - INTERVAL {LOOKBACK_DAYS} DAY
  AND date < DATE '{AS_OF_DATE}'
"""


def site_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows of the site with the most export rows."""
    exports = point_exports(spark, folder)
    site = ops.busiest_site(exports)
    obs = ops.merge_observations(exports)
    if site is None:
        return obs.limit(0).select("lat", "lon", "date", *INDICES, "n_samples")
    return (ops.site_lookup(obs, *site)
            .select("lat", "lon", "date", *INDICES, "n_samples"))


SITE_LOOKUP_SQL = f"""
WITH {CLEAN_OBSERVATIONS_CTE},
busiest AS (
  SELECT lat, lon FROM point_samples GROUP BY lat, lon
  ORDER BY count(*) DESC, lat, lon LIMIT 1
)
SELECT c.lat, c.lon, c.date, c.ndvi, c.ndwi, c.evi, c.savi, c.n_samples
FROM clean c JOIN busiest b ON c.lat = b.lat AND c.lon = b.lon
"""


def ordered_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First ten clean rows in site and date order."""
    return ops.ordered_preview(clean_observations(spark, folder)).select(
        "lat", "lon", "date", *INDICES)


ORDERED_PREVIEW_SQL = (f"WITH {CLEAN_OBSERVATIONS_CTE}\n"
                       "SELECT lat, lon, date, ndvi, ndwi, evi, savi FROM clean "
                       "ORDER BY lat, lon, date LIMIT 10")


def point_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates parsed from each row's GeoJSON, compared with lat and lon."""
    exports = point_exports(spark, folder)
    lon, lat = geojson_point_lon_lat("geo")
    return (exports.select("system_index", "fetched_at", "lat", "lon",
                           lat.alias("geo_lat"), lon.alias("geo_lon"))
            .withColumn("matches", (F.col("geo_lat") == F.col("lat"))
                        & (F.col("geo_lon") == F.col("lon"))))


POINT_COORDINATES_SQL = """
WITH parsed AS (
  SELECT system_index, fetched_at, lat, lon,
         TRY_CAST(json_extract_string(geo, '$.type') AS VARCHAR) AS gtype,
         TRY_CAST(json_extract(geo, '$.coordinates') AS DOUBLE[]) AS coords
  FROM point_samples
), ok AS (
  SELECT *, gtype = 'Point' AND len(coords) >= 2 AS good FROM parsed
)
SELECT system_index, fetched_at, lat, lon,
       CASE WHEN good THEN coords[2] END AS geo_lat,
       CASE WHEN good THEN coords[1] END AS geo_lon,
       CASE WHEN good THEN coords[2] = lat AND coords[1] = lon END AS matches
FROM ok
"""


def point_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the export as a CSV folder with export column names, read it back."""
    path = work_dir(spark, "point-export-csv")
    write_point_export_csv(point_exports(spark, folder), path)
    return read_point_export_csv(spark, path)


POINT_EXPORT_ROUNDTRIP_SQL = "SELECT * FROM point_samples"
