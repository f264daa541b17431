"""Jobs over leaf images: catalogue, disease classifier, scoring, photo matching."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import images as im
from verdant.operators import pictures as pic
from verdant.operators.pictures import PictureModel
from verdant.operators.reports import field_photos
from verdant.operators.spatial import nearest_sites
from verdant.plans.inputs import usable_observations
from verdant.plans.sql_fragments import USABLE_CTE
from verdant.session import work_dir
from verdant.sources.images import read_embeddings, read_image_listing
from verdant.sources.pictures import decode_png, read_pictures
from verdant.sources.tables import table_path


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_image_listing(spark, table_path(folder, "leaf_images"))


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return im.image_catalog(listing(spark, folder))


def image_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Training and validation images with split and class from folder names."""
    return catalog(spark, folder)


def image_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Files under the dataset folders that cannot be used, with the reason."""
    return im.quarantine(listing(spark, folder))


_LAYOUT = im.LAYOUT
IMAGE_CATALOG_SQL = f"""
WITH parts AS (
  SELECT path, length, regexp_extract(path, '{_LAYOUT}', 1) AS split,
         lower(regexp_extract(path, '{_LAYOUT}', 2)) AS cls,
         regexp_extract(path, '{_LAYOUT}', 3) AS file
  FROM leaf_images WHERE regexp_matches(path, '{_LAYOUT}')
)
SELECT path, split,
       CASE cls WHEN 'early_blight' THEN 'Early_Blight' WHEN 'late_blight' THEN 'Late_Blight'
                ELSE 'Healthy' END AS label,
       CAST(length AS BIGINT) AS length
FROM parts
WHERE split IN ('train', 'val') AND cls IN ('early_blight', 'late_blight', 'healthy')
  AND regexp_matches(lower(file), '\\.(jpg|jpeg|png)$') AND length > 0
"""


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_embeddings(spark, table_path(folder, "image_embeddings"))


def _training_data(spark: SparkSession, folder: str):
    emb = embeddings(spark, folder)
    backbone = im.busiest_backbone(emb)
    rows = im.labelled_embeddings(emb, catalog(spark, folder), backbone).persist()
    return backbone, rows


def train_leaf_classifier(spark: SparkSession, folder: str,
                          model_path: str | None = None) -> DataFrame:
    """Fit the leaf-disease head on training embeddings; score the validation images.

    The saved pipeline keeps the class names with the weights.
    """
    _, rows = _training_data(spark, folder)
    model = im.fit_leaf_classifier(rows.where(F.col("split") == "train"))
    model.write().overwrite().save(model_path or work_dir(spark, "leaf-classifier"))
    val = rows.where(F.col("split") == "val")
    return im.classify_with_model(model, val).select("path", "label", "prediction",
                                                     "confidence", "probs")


def pictures(spark: SparkSession, folder: str) -> DataFrame:
    return read_pictures(spark, table_path(folder, "leaf_pictures"))


def catalogued_pictures(spark: SparkSession, folder: str) -> DataFrame:
    """The pictures of the catalogue with their split and class."""
    known = catalog(spark, folder).select("path", "split", F.col("label").alias("catalog_label"))
    return pictures(spark, folder).where(F.col("path").startswith("dataset/")).join(known, "path")


def leaf_model(spark: SparkSession, folder: str, model_path: str | None = None) -> PictureModel:
    """The colour classifier saved at ``model_path``.

    Without a path one is first trained on the folder's own training pictures and saved.
    """
    if model_path is None:
        model_path = work_dir(spark, "colour-classifier")
        train = catalogued_pictures(spark, folder).where("split = 'train'")
        pic.fit_colour_classifier(train.withColumnRenamed("catalog_label", "label")
                                  ).write().save(model_path)
    return pic.colour_model(PipelineModel.load(model_path))


def classify_leaf_images(spark: SparkSession, folder: str,
                         model: PictureModel | None = None) -> DataFrame:
    """Label, confidence and percentages of every catalogued picture by a disease model.

    ``model`` brings its own decoder; without one, :func:`leaf_model` is used.  Pictures
    that cannot be decoded are left to :func:`picture_quarantine`.
    """
    scored = pic.score_pictures(catalogued_pictures(spark, folder),
                                model or leaf_model(spark, folder))
    return scored.where("problem is null").drop("problem")


def picture_quarantine(spark: SparkSession, folder: str,
                       decode: Callable[[bytes], np.ndarray] = decode_png) -> DataFrame:
    """Stored pictures, field photos included, that a decoder cannot read, with the reason."""
    nothing = PictureModel((), lambda: lambda images: np.zeros((len(images), 0)), decode)
    return pic.score_pictures(pictures(spark, folder), nothing).where(
        "problem is not null").select("path", "problem")


def diagnose_sites(spark: SparkSession, folder: str, sites: DataFrame,
                   model: PictureModel | None = None) -> DataFrame:
    """Leaf diseases on the field photos taken at ``sites``; other photos are not scored."""
    return pic.diagnose_sites(sites, pictures(spark, folder), model or leaf_model(spark, folder))


def probes(spark: SparkSession, folder: str) -> DataFrame:
    photos = field_photos(listing(spark, folder))
    return photos.select("path", F.col("lat_text").cast("double").alias("probe_lat"),
                         F.col("lon_text").cast("double").alias("probe_lon"))


def nearest_site(spark: SparkSession, folder: str) -> DataFrame:
    """Closest usable site of every field-photo location (Manhattan distance)."""
    sites = usable_observations(spark, folder).select("lat", "lon")
    return nearest_sites(probes(spark, folder), sites).select(
        "path", "probe_lat", "probe_lon", "lat", "lon", "distance")


NEAREST_SITE_SQL = f"""WITH {USABLE_CTE},
sites AS (SELECT DISTINCT lat, lon FROM usable),
probes AS (
  SELECT path, CAST(regexp_extract(path, '^field/[^/]+/([^/_]+)_([^/_]+)/[^/]+$', 1) AS DOUBLE)
           AS probe_lat,
         CAST(regexp_extract(path, '^field/[^/]+/([^/_]+)_([^/_]+)/[^/]+$', 2) AS DOUBLE)
           AS probe_lon
  FROM leaf_images WHERE regexp_matches(path, '^field/[^/]+/([^/_]+)_([^/_]+)/[^/]+$')
),
ranked AS (
  SELECT p.path, p.probe_lat, p.probe_lon, s.lat, s.lon,
         abs(s.lat - p.probe_lat) + abs(s.lon - p.probe_lon) AS distance,
         row_number() OVER (PARTITION BY p.path
                            ORDER BY abs(s.lat - p.probe_lat) + abs(s.lon - p.probe_lon),
                                     s.lat, s.lon) AS rn
  FROM probes p, sites s
)
SELECT path, probe_lat, probe_lon, lat, lon, distance FROM ranked WHERE rn = 1"""
