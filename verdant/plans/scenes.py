"""Jobs over scene pixels and monitored areas: from imagery to point exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.config import BANDS, DEFAULTS
from verdant.functions import indices as ix
from verdant.operators import spatial as sp
from verdant.operators.observations import trailing_window
from verdant.session import work_dir
from verdant.sources.scenes import REQUIRED_PIXEL_COLUMNS, read_areas, read_scene_pixels
from verdant.sources.tables import read_written, table_path

# Parameters of the published runs.
AS_OF_DATE = "2025-10-01"
LOOKBACK_DAYS = 100
CENTRE_RADIUS_M = 50.0


def pixels(spark: SparkSession, folder: str) -> DataFrame:
    return read_scene_pixels(spark, table_path(folder, "scene_pixels"))


def areas(spark: SparkSession, folder: str) -> DataFrame:
    return read_areas(spark, table_path(folder, "fetch_areas"))


def read_scene_pixels_job(spark: SparkSession, folder: str) -> DataFrame:
    """The pixel table with the thirteen columns the index jobs need."""
    return pixels(spark, folder).select(*REQUIRED_PIXEL_COLUMNS)


READ_SCENE_PIXELS_SQL = ("SELECT scene_id, date, cloud_pct, x_m, y_m, lat, lon, "
                         "b2, b3, b4, b8, b11, b12 FROM scene_pixels")


def _sql_ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE ({num}) / ({den}) END"


def _sql_indices(p: str = "") -> str:
    b = {k: f"CAST({p}{k} AS DOUBLE)" for k in ("b2", "b3", "b4", "b8")}
    return ", ".join([
        _sql_ratio(f"{b['b8']} - {b['b4']}", f"{b['b8']} + {b['b4']}") + " AS ndvi",
        _sql_ratio(f"{b['b3']} - {b['b8']}", f"{b['b3']} + {b['b8']}") + " AS ndwi",
        "2.5 * " + _sql_ratio(f"{b['b8']} - {b['b4']}",
                              f"{b['b8']} + 6.0 * {b['b4']} - 7.5 * {b['b2']} + 1.0") + " AS evi",
        "1.5 * " + _sql_ratio(f"{b['b8']} - {b['b4']}",
                              f"{b['b8']} + {b['b4']} + 0.5") + " AS savi",
    ])


def spectral_indices(spark: SparkSession, folder: str) -> DataFrame:
    """NDVI, NDWI, EVI and SAVI of every pixel from its raw band integers."""
    px = pixels(spark, folder)
    return ix.with_indices(px).select("scene_id", "date", "x_m", "y_m",
                                      "ndvi", "ndwi", "evi", "savi")


SPECTRAL_INDICES_SQL = f"SELECT scene_id, date, x_m, y_m, {_sql_indices()} FROM scene_pixels"


def ndre(spark: SparkSession, folder: str) -> DataFrame:
    """Red-edge index of every pixel."""
    return pixels(spark, folder).select("scene_id", "date", "x_m", "y_m",
                                        ix.ndre().alias("ndre"))


NDRE_SQL = ("SELECT scene_id, date, x_m, y_m, "
            + _sql_ratio("CAST(b8 AS DOUBLE) - CAST(b5 AS DOUBLE)",
                         "CAST(b8 AS DOUBLE) + CAST(b5 AS DOUBLE)")
            + " AS ndre FROM scene_pixels")


def cloud_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Scenes whose cloud percentage is strictly below the limit on every row."""
    return sp.cloud_filter(pixels(spark, folder), DEFAULTS.cloud_limit)


CLOUD_FILTER_SQL = """
SELECT scene_id, min(date) AS date, max(cloud_pct) AS cloud_pct,
       CAST(count(*) AS BIGINT) AS n_pixels
FROM scene_pixels GROUP BY scene_id
HAVING bool_and(cloud_pct IS NOT NULL AND cloud_pct < 20.0::DOUBLE)
"""


def cloud_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Pixels not flagged as opaque cloud or cirrus."""
    return sp.cloud_mask(pixels(spark, folder)).select(
        "scene_id", "date", "x_m", "y_m", "lat", "lon", *BANDS, "qa60")


CLOUD_MASK_SQL = """
SELECT scene_id, date, x_m, y_m, lat, lon, b2, b3, b4, b8, b11, b12, qa60
FROM scene_pixels WHERE qa60 IS NOT NULL AND (qa60 & 3072) = 0
"""


def _sql_haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2.0 * 6371000.0 * asin(sqrt(least(1.0, "
            f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * "
            f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))")


def area_filter(spark: SparkSession, folder: str) -> DataFrame:
    """For every area, the scenes reaching into its circle with the pixels inside."""
    return sp.area_scenes(pixels(spark, folder), areas(spark, folder))


AREA_FILTER_SQL = f"""
WITH inside AS (
  SELECT a.area_id, p.scene_id FROM fetch_areas a JOIN scene_pixels p
    ON {_sql_haversine("a.center_lat", "a.center_lon", "p.lat", "p.lon")} <= a.buffer_m
), scenes AS (
  SELECT scene_id, min(date) AS date, min(cloud_pct) AS cloud_pct FROM scene_pixels GROUP BY scene_id
)
SELECT i.area_id, i.scene_id, s.date, s.cloud_pct, CAST(count(*) AS BIGINT) AS n_pixels
FROM inside i JOIN scenes s USING (scene_id) GROUP BY i.area_id, i.scene_id, s.date, s.cloud_pct
"""


def recent_clear_pixels(px: DataFrame, as_of: str = AS_OF_DATE,
                        days: int = LOOKBACK_DAYS, mask: bool = True) -> DataFrame:
    """Pixels of the trailing window whose scene passes the cloud filter.

    A scene passes by all of its rows, those outside the window included.
    """
    window = trailing_window(px, as_of, days)
    clear = sp.cloud_filter(px, DEFAULTS.cloud_limit).select("scene_id")
    kept = sp.cloud_mask(window) if mask else window
    return kept.join(clear, "scene_id", "left_semi")


def field_stress(spark: SparkSession, folder: str, fields: DataFrame) -> DataFrame:
    """Greenness and share of stress of each field in every clear scene.

    ``fields`` has ``area_id`` and ``corners``, the field's boundary.
    """
    px = pixels(spark, folder)
    clear = sp.cloud_filter(px, DEFAULTS.cloud_limit).select("scene_id", F.col("date").alias("_date"))
    kept = sp.cloud_mask(px).join(clear, "scene_id").withColumn("date", F.col("_date"))
    return sp.field_condition(kept, fields)


def median_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Cloud-free per-location median of each band over recent clear scenes."""
    px = recent_clear_pixels(pixels(spark, folder))
    return sp.median_composite(px).select(
        "x_m", "y_m", "n_scenes", *BANDS, "ndvi", "ndwi", "evi", "savi")


MEDIAN_COMPOSITE_SQL = f"""
WITH passing AS (
  SELECT scene_id FROM scene_pixels GROUP BY scene_id
  HAVING bool_and(cloud_pct IS NOT NULL AND cloud_pct < 20.0::DOUBLE)
), px AS (
  SELECT * FROM scene_pixels
  WHERE qa60 IS NOT NULL AND (qa60 & 3072) = 0
    AND date >= DATE '{AS_OF_DATE}' - INTERVAL {LOOKBACK_DAYS} DAY
    AND date < DATE '{AS_OF_DATE}'
    AND scene_id IN (SELECT scene_id FROM passing)
), comp AS (
  SELECT x_m, y_m, CAST(count(*) AS BIGINT) AS n_scenes,
         {", ".join(f"median(CAST({b} AS DOUBLE)) AS {b}" for b in BANDS)}
  FROM px GROUP BY x_m, y_m
)
SELECT x_m, y_m, n_scenes, {", ".join(BANDS)}, {_sql_indices()} FROM comp
"""


def sample_points(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded random sample points inside every area's circle."""
    return sp.sample_points(areas(spark, folder), DEFAULTS.seed)


def sample_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Band means of every scene's pixels within 50 m of each area centre."""
    centres = areas(spark, folder).select(
        "area_id", F.col("center_lat").alias("lat"), F.col("center_lon").alias("lon"))
    means = sp.sample_at_points(pixels(spark, folder), centres, CENTRE_RADIUS_M, ["area_id"])
    return means.select("area_id", "scene_id", "date", "n_pixels", *BANDS)


SAMPLE_PIXELS_SQL = f"""
SELECT a.area_id, p.scene_id,
       (SELECT min(s.date) FROM scene_pixels s WHERE s.scene_id = p.scene_id) AS date, CAST(count(*) AS BIGINT) AS n_pixels,
       {", ".join(f"avg(CAST(p.{b} AS DOUBLE)) AS {b}" for b in BANDS)}
FROM fetch_areas a JOIN scene_pixels p
  ON {_sql_haversine("a.center_lat", "a.center_lon", "p.lat", "p.lon")} <= {CENTRE_RADIUS_M}
GROUP BY a.area_id, p.scene_id
"""

EXPORT_COLUMNS = ("system_index", "area_id", "point_index", "scene_id", "date", "lat", "lon",
                  *BANDS, "ndvi", "ndwi", "evi", "savi", "geo")


def acquire(px: DataFrame, area_table: DataFrame, as_of: str = AS_OF_DATE,
            days: int = LOOKBACK_DAYS, radius_m: float = CENTRE_RADIUS_M,
            seed: int = DEFAULTS.seed) -> DataFrame:
    """Point export from a pixel table: recent clear scenes sampled at seeded points.

    Date and cloud filters run before sampling; points are drawn per area; each point takes the band means
    of the scene's pixels within ``radius_m`` and the indices of those means.
    """
    clear = recent_clear_pixels(px, as_of, days, mask=False)
    points = sp.sample_points(area_table, seed)
    samples = sp.sample_at_points(clear, points, radius_m, ["area_id", "point_index"])
    return sp.export_rows(samples).select(*EXPORT_COLUMNS)


def acquire_observations(spark: SparkSession, folder: str, as_of: str = AS_OF_DATE,
                         out_path: str | None = None) -> DataFrame:
    """Write a point export from the pixel table for the window before ``as_of``.

    Returns the rows at ``out_path`` (by default a new table).
    """
    out_path = out_path or work_dir(spark, "acquired-export")
    export = acquire(pixels(spark, folder), areas(spark, folder), as_of)
    export.write.mode("overwrite").parquet(out_path)
    return read_written(export, out_path)
