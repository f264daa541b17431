"""Scene pixel tables and monitored areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from verdant.sources.tables import read_declared

SCENE_PIXEL_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("cloud_pct", T.DoubleType()),
    T.StructField("x_m", T.DoubleType()),
    T.StructField("y_m", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("b2", T.IntegerType()),
    T.StructField("b3", T.IntegerType()),
    T.StructField("b4", T.IntegerType()),
    T.StructField("b8", T.IntegerType()),
    T.StructField("b11", T.IntegerType()),
    T.StructField("b12", T.IntegerType()),
    T.StructField("b5", T.IntegerType()),
    T.StructField("qa60", T.IntegerType()),
])

# The pixel columns every index job needs; b5 and qa60 are optional.
REQUIRED_PIXEL_COLUMNS = ("scene_id", "date", "cloud_pct", "x_m", "y_m", "lat", "lon",
                          "b2", "b3", "b4", "b8", "b11", "b12")

AREA_SCHEMA = T.StructType([
    T.StructField("area_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("center_lat", T.DoubleType()),
    T.StructField("center_lon", T.DoubleType()),
    T.StructField("buffer_m", T.DoubleType()),
    T.StructField("n_points", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

REQUIRED_AREA_COLUMNS = ("area_id", "center_lat", "center_lon", "buffer_m", "n_points")


def read_scene_pixels(spark: SparkSession, path: str,
                      required: tuple[str, ...] = REQUIRED_PIXEL_COLUMNS) -> DataFrame:
    """Read a pixel table with the declared schema after validating it."""
    return read_declared(spark, path, SCENE_PIXEL_SCHEMA, required, "scene pixels")


def read_areas(spark: SparkSession, path: str) -> DataFrame:
    """Read the monitored areas with the declared schema after validating them."""
    return read_declared(spark, path, AREA_SCHEMA, REQUIRED_AREA_COLUMNS, "fetch areas")
